"""Word segmentation and term filtering against dictionary tables.

Content is cut into runs: a maximal run of ASCII letters and digits is one
token (lower-cased); a maximal run of Han characters is cut by forward maximum
matching against the segmentation dictionary (at each position the longest
dictionary word starting there, else the single character).  Every other
character separates tokens.

A run can also be cut in smart mode, which weighs all its cuts instead of taking the longest
word at each position: see ``best_lengths``.

Each document is cut in one pass over Arrow batches, with the dictionary in every
task; no text is shuffled.  A dictionary too large for that is joined instead: the
candidate substrings of each distinct Han run are matched by a join and walked left to
right, and the cut runs are joined back to their documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.operators.util import BROADCAST_MAX_BYTES, broadcast_if_small, data_bytes
from tagweave.sources.lexicon import load_pos_lexicon, load_word_lists

# A token run: ASCII letters and digits, or Han characters.
RUN_PATTERN = r"[A-Za-z0-9]+|\p{IsHan}+"
HAN_ONLY = r"^\p{IsHan}+$"
# Runs that touch each other.
STRETCH_PATTERN = r"[A-Za-z0-9\p{IsHan}]+"
# Word classes kept as content words: noun and adjective.
CONTENT_CLASSES = ("n", "a")
MIN_TERM_LENGTH = 2
# A task hands documents on once it holds so many of their tokens, as each takes a Python string of some 80 bytes.
HELD_TOKENS = 100_000


@dataclass
class Dictionaries:
    """The lexicon and word lists a run needs, each parsed once and cached.

    ``lexicon``: term, tag, line_no.  ``words``: list_name, term.
    ``segmentation``: the words that can match inside a Han run.
    ``stop``: lower-cased stop words.  ``max_word_len``: longest segmentation word.
    ``sizes``: bytes of the lexicon, segmentation and stop tables, measured
    once when they are loaded, which decide whether each is broadcast.
    """

    lexicon: DataFrame
    words: DataFrame
    segmentation: DataFrame
    stop: DataFrame
    max_word_len: int
    sizes: dict

    @classmethod
    def from_lines(cls, pos_lines: DataFrame | None, word_lines: DataFrame) -> "Dictionaries":
        """From raw lines; without a lexicon (None), words have no tag and only the lists cut the text."""
        if pos_lines is None:
            pos_lines = word_lines.sparkSession.createDataFrame([], "line_no long, line string")
        lexicon = load_pos_lexicon(pos_lines).cache()
        words = load_word_lists(word_lines).cache()
        seg = (lexicon.select("term").unionByName(words.select("term"))
               .where(F.col("term").rlike(HAN_ONLY)).distinct().cache())
        stop = (words.where(F.col("list_name") == "stop")
                .select(F.lower("term").alias("stop_term")).distinct().cache())
        longest = seg.agg(F.max(F.length("term"))).first()[0]
        sizes = {"segmentation": data_bytes(seg), "lexicon": data_bytes(lexicon), "stop": data_bytes(stop)}
        return cls(lexicon, words, seg, stop, int(longest or 1), sizes)

    def release(self) -> None:
        for df in (self.lexicon, self.words, self.segmentation, self.stop):
            df.unpersist()


def document_runs(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """``doc_id, run_idx, run, is_han``: the token runs of each document in order."""
    runs = docs.select("doc_id", F.posexplode(F.regexp_extract_all(F.col(text_col), F.lit(RUN_PATTERN), 0))
                       .alias("run_idx", "run"))
    return runs.withColumn("is_han", F.col("run").rlike("^\\p{IsHan}"))


def segment_runs(han_runs: DataFrame, dictionary: Dictionaries, smart: bool = False) -> DataFrame:
    """``run, tokens``: each distinct Han run cut by forward maximum matching, or in smart mode."""
    runs = han_runs.select("run").distinct()
    n = F.length("run")
    cand = runs.select("run", F.explode(
        F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))).alias("i"))
    # Candidate words of two characters or more; single characters need no lookup.
    top = F.least(F.lit(dictionary.max_word_len), n - F.col("i"))
    cand = cand.select("run", "i", F.explode(
        F.when(top >= 2, F.sequence(F.lit(2), top)).otherwise(F.array().cast("array<int>"))).alias("L"))
    cand = cand.withColumn("w", F.substring("run", F.col("i") + 1, F.col("L")))
    seg = broadcast_if_small(dictionary.segmentation.withColumnRenamed("term", "w_dict"),
                             known_bytes=dictionary.sizes["segmentation"])
    matched = cand.join(seg, cand["w"] == seg["w_dict"], "inner")
    # Sorted by position, longest first: the first match at or after the walk's
    # next position is the longest word starting there.
    spans = matched.groupBy("run").agg(
        F.array_sort(F.collect_list(F.struct("i", (-F.col("L")).alias("negL")))).alias("spans"))
    spans = runs.join(spans, "run", "left")
    if smart:
        return spans.mapInArrow(cut_spans, "run string, tokens array<string>")
    # Positions from a to b - 1 as single characters ('sequence' would count down when b <= a).
    singles = ("transform(if({a} < {b}, sequence({a}, {b} - 1), cast(array() as array<int>)), "
               "p -> named_struct('i', p, 'len', 1))")
    walk = F.expr(f"""
        aggregate(coalesce(spans, cast(array() as array<struct<i:int,negL:int>>)),
                  named_struct('nxt', 0, 'out', cast(array() as array<struct<i:int,len:int>>)),
                  (acc, s) -> if(s.i < acc.nxt, acc,
                                 named_struct('nxt', s.i - s.negL,
                                              'out', concat(acc.out, {singles.format(a="acc.nxt", b="s.i")},
                                                            array(named_struct('i', s.i, 'len', -s.negL))))),
                  acc -> concat(acc.out, {singles.format(a="acc.nxt", b="length(run)")}))
    """)
    tokens = F.transform(walk, lambda s: F.substring(F.col("run"), s["i"] + 1, s["len"]))
    return spans.select("run", tokens.alias("tokens"))


def run_cutter(words: list[str]) -> Callable[[str], Iterator[str]]:
    """A function that cuts a Han run by forward maximum matching with ``words``.

    The words are indexed by their first two characters, so a position looks up only
    lengths that some word with that beginning has.
    """
    known = {w for w in words if len(w) > 1}
    found = defaultdict(set)
    for w in known:
        found[w[:2]].add(len(w))
    lengths = {start: sorted(ls, reverse=True) for start, ls in found.items()}

    def cut(run: str) -> Iterator[str]:
        i = 0
        while i < len(run):
            # A slice past the run's end is shorter than the word, so it cannot be mistaken for it.
            n = next((n for n in lengths.get(run[i:i + 2], ()) if len(run) - i >= n and run[i:i + n] in known), 1)
            yield run[i:i + n]
            i += n
    return cut


def best_lengths(n: int, words_ending: Callable[[int], Iterable[int]]) -> list[int]:
    """The lengths of the tokens that cut a run of ``n`` characters best.

    ``words_ending`` gives the lengths, ascending, of the dictionary words of two or more
    characters that end at a position.  The best cut leaves the fewest characters single; of such cuts,
    the one with the fewest tokens; of these, the one with the longer token where they first differ,
    from the run's end.  The best cut up to a position extends the best cut up to its last token, so
    one walk over the run finds it.
    """
    single = n + 2  # outweighs any number of tokens
    cost, last = [0] * (n + 1), [1] * (n + 1)
    for end in range(1, n + 1):
        least = cost[end - 1] + single
        for length in words_ending(end):
            if cost[end - length] + 1 <= least:
                least, last[end] = cost[end - length] + 1, length
        cost[end] = least
    found, end = [], n
    while end:
        found.append(last[end])
        end -= last[end]
    return found[::-1]


def pieces(run: str, lengths: list[int]) -> Iterator[str]:
    """The run cut into tokens of these lengths."""
    start = 0
    for length in lengths:
        yield run[start:start + length]
        start += length


def smart_cutter(words: list[str]) -> Callable[[str], Iterator[str]]:
    """A function that cuts a Han run in smart mode with ``words``, indexed by their last two characters."""
    known = {w for w in words if len(w) > 1}
    found = defaultdict(set)
    for w in known:
        found[w[-2:]].add(len(w))
    lengths = {end: sorted(ls) for end, ls in found.items()}

    def cut(run: str) -> Iterator[str]:
        ending = lambda end: (n for n in lengths.get(run[max(end - 2, 0):end], ()) if n <= end and run[end - n:end] in known)
        return pieces(run, best_lengths(len(run), ending))
    return cut


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut runs in smart mode, given the places ``i`` and negative lengths of their dictionary words."""
    for batch in batches:
        tokens = []
        for run, spans in zip(batch.column("run").to_pylist(), batch.column("spans").to_pylist()):
            ending = defaultdict(list)
            for span in spans or ():
                ending[span["i"] - span["negL"]].append(-span["negL"])
            tokens.append(list(pieces(run, best_lengths(len(run), lambda end: sorted(ending.get(end, ()))))))
        yield pa.RecordBatch.from_arrays([batch.column("run"), pa.array(tokens, pa.list_(pa.string()))], ["run", "tokens"])


def token_batches(batch: pa.RecordBatch, tokens_of: Callable[[list], list]) -> Iterator[pa.RecordBatch]:
    """``doc_id, tokens`` of the documents ``doc_id, runs`` in a batch, a bounded number of tokens at a time."""
    found, held = [], 0
    for i, row in enumerate(batch.column("runs"), 1):
        found.append(tokens_of(row.as_py() or []))
        held += len(found[-1])
        if held >= HELD_TOKENS or i == batch.num_rows:
            ids = batch.column("doc_id").slice(i - len(found), len(found))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.list_(pa.string()))], ["doc_id", "tokens"])
            found, held = [], 0


def segmented_documents(docs: DataFrame, dictionary: Dictionaries, keep: DataFrame | None = None, drop: DataFrame | None = None,
                        min_len: int = 1, smart: bool = False, gaps: bool = False) -> DataFrame:
    """``doc_id, tokens``: each document's tokens in order, in one pass without a shuffle.

    Only tokens of ``min_len`` characters or more stay, that are in ``keep`` (if given) and not in
    ``drop`` once lower-cased.  Both have one column of words and, like the dictionary, are held
    by every task, so the caller checks their size.  With ``gaps``, a null stands for each token left
    out and for what separates tokens, so neighbours in the array touch in the text.
    """
    listed = lambda df: [r[0] for r in df.collect()]
    words = listed(dictionary.segmentation.select("term"))
    kept = None if keep is None else frozenset(listed(keep))
    dropped = frozenset() if drop is None else frozenset(listed(drop))
    in_text = lambda text, pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    runs = in_text(F.col("content"), RUN_PATTERN)
    if gaps:
        runs = F.flatten(F.transform(in_text(F.col("content"), STRETCH_PATTERN),
                                     lambda s: F.concat(in_text(s, RUN_PATTERN), F.array(F.lit(None).cast("string")))))
    runs = docs.select("doc_id", runs.alias("runs"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = smart_cutter(words) if smart else run_cutter(words)
        stays = lambda t: len(t) >= min_len and (kept is None or t in kept) and t.lower() not in dropped

        def of(row: list[str | None]) -> list[str | None]:
            if gaps:
                found = (t for run in row for t in ((None,) if run is None else (run.lower(),) if run.isascii() else cut(run)))
                return [t if t is not None and stays(t) else None for t in found]
            return [t for run in row for t in ((run.lower(),) if run.isascii() else cut(run)) if stays(t)]
        for batch in batches:
            yield from token_batches(batch, of)

    return runs.mapInArrow(tokens, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens array<string>")


def fits_in_tasks(dictionary: Dictionaries) -> bool:
    """Whether the dictionaries are small enough for every task to hold them."""
    return sum(dictionary.sizes.values()) <= BROADCAST_MAX_BYTES


def segment_text(docs: DataFrame, dictionary: Dictionaries, smart: bool = False) -> DataFrame:
    """``doc_id, pos, term``: one row per token, ``pos`` its 0-based order in the document."""
    if fits_in_tasks(dictionary):
        return segmented_documents(docs, dictionary, smart=smart).select("doc_id", F.posexplode("tokens").alias("pos", "term"))
    return joined_segments(docs, dictionary, smart)


def joined_segments(docs: DataFrame, dictionary: Dictionaries, smart: bool = False) -> DataFrame:
    """The rows of ``segment_text`` by joins, for a dictionary of any size."""
    runs = document_runs(docs)
    han = runs.where("is_han")
    latin = (runs.where(~F.col("is_han"))
             .select("doc_id", "run_idx", F.array(F.lower("run")).alias("tokens")))
    segmented = segment_runs(han, dictionary, smart)
    han_tokens = han.join(segmented, "run").select("doc_id", "run_idx", "tokens")
    pieces = latin.unionByName(han_tokens)
    flat = pieces.select("doc_id", "run_idx", F.posexplode("tokens").alias("k", "term"))
    order = Window.partitionBy("doc_id").orderBy("run_idx", "k")
    return flat.select("doc_id", (F.row_number().over(order) - 1).cast("int").alias("pos"), "term")


def remove_stopwords(tokens: DataFrame, dictionary: Dictionaries) -> DataFrame:
    """Drop tokens equal to a stop word, both lower-cased; positions keep their gaps."""
    stop = broadcast_if_small(dictionary.stop, known_bytes=dictionary.sizes["stop"])
    return tokens.join(stop, F.lower(tokens["term"]) == stop["stop_term"], "left_anti")


def tag_pos(tokens: DataFrame, dictionary: Dictionaries) -> DataFrame:
    """Attach the exactly matching lexicon tag and its word class ('-' when unknown)."""
    lex = broadcast_if_small(dictionary.lexicon.select(F.col("term").alias("lex_term"), "tag"),
                             known_bytes=dictionary.sizes["lexicon"])
    tagged = tokens.join(lex, tokens["term"] == lex["lex_term"], "left").drop("lex_term")
    return tagged.withColumn("pos_class", F.coalesce(F.substring("tag", 1, 1), F.lit("-")))


def filter_terms(tagged: DataFrame, min_len: int = MIN_TERM_LENGTH,
                 classes: tuple[str, ...] | None = CONTENT_CLASSES) -> DataFrame:
    """Keep terms of at least ``min_len`` characters and, unless ``classes`` is None, of those classes."""
    keep = F.length("term") >= min_len
    if classes is not None:
        keep = keep & F.col("pos_class").isin(*classes)
    return tagged.where(keep).select("doc_id", "pos", "term")


def filtered_tokens(docs: DataFrame, dictionary: Dictionaries, min_len: int = MIN_TERM_LENGTH,
                    classes: tuple[str, ...] | None = CONTENT_CLASSES, smart: bool = False) -> DataFrame:
    """Segment, drop stop words, tag and filter: ``doc_id, pos, term``."""
    tagged = tag_pos(remove_stopwords(segment_text(docs, dictionary, smart), dictionary), dictionary)
    return filter_terms(tagged, min_len, classes)


def words_of_classes(dictionary: Dictionaries, classes: tuple[str, ...] | None) -> DataFrame | None:
    """The lexicon's words of these classes; None if every class counts."""
    return None if classes is None else dictionary.lexicon.where(F.substring("tag", 1, 1).isin(*classes)).select("term")


def tokenize_documents(docs: DataFrame, dictionary: Dictionaries, min_len: int = MIN_TERM_LENGTH,
                       classes: tuple[str, ...] | None = CONTENT_CLASSES, smart: bool = False) -> DataFrame:
    """``doc_id, tokens, n_tokens``: every document, its filtered terms in text order.

    ``classes`` are the word classes to keep; None keeps all, unknown words too.  Documents
    whose terms were all filtered out keep a row with an empty array.
    """
    if fits_in_tasks(dictionary):
        found = segmented_documents(docs, dictionary, words_of_classes(dictionary, classes), dictionary.stop, min_len, smart)
        return found.select("doc_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))
    terms = filtered_tokens(docs, dictionary, min_len, classes, smart)
    per_doc = terms.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("pt"))
    joined = docs.select("doc_id").join(per_doc, "doc_id", "left")
    tokens = F.coalesce(F.transform("pt", lambda x: x["term"]), F.array().cast("array<string>"))
    return joined.select("doc_id", tokens.alias("tokens"), F.size(tokens).cast("int").alias("n_tokens"))
