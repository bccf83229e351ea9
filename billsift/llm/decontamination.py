"""Detect benchmark contamination in documents using only built-in Spark functions.

Documents are fingerprinted in sliding windows a few words shorter than the items, which allows a stride greater than
one. Each item is indexed by all its windows of that size, so any copy contains at least one window that is looked up.
Similar fingerprints give a candidate alignment, and the item-length passage there is verified by shingle similarity.

If the benchmark is small enough to broadcast, this takes a single scan and only confirmed matches are shuffled. A
larger benchmark uses a shuffle join. A contaminated passage shares a shingle with its item, so only windows near a
shared shingle are shuffled. In that case the corpus is tokenized once and read once more to fetch the candidate texts,
regardless of the number of items. Both strategies return the same result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.text import select_with_barrier
from billsift.llm.joins import (
    DOCUMENT_KEY,
    join_to_documents,
    select_keyed_texts,
    salted_join,
)
from billsift.llm.shingle_sieve import find_shared_shingle_positions
from billsift.llm.simhash import (
    SHORT_WORD_LENGTH,
    with_window_fingerprints,
    with_block_keys,
    with_probe_keys,
    hash_words,
)
from billsift.operators.frames import prepare_skew_join_lookup, aggregate_by
from billsift.session import materialize

# A word is a lowercased sequence of letters, marks and digits.
WORDS_EXPR = r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}]+', 0)"
# Window stride, in words, used to search for an item. Each stride divides the larger ones.
STRIDE_EXPR = (
    "CASE WHEN size(words) >= 12 THEN 4 WHEN size(words) >= 6 THEN 2 ELSE 1 END"
)
# Number of item words that hash identically in any copy: all except a trailing short word.
STABLE_WORD_COUNT_EXPR = (
    f"size(words) - int(length(try_element_at(words, -1)) <= {SHORT_WORD_LENGTH})"
)
# Window sizes are 1, 3, 7, 11 and so on up to this limit. A longer item can match on any of its windows.
MAX_WINDOW_WORDS = 63
# Item columns needed to verify a candidate passage.
ITEM_COLUMNS = ("item", "item_id", "weighted")


@dataclass(frozen=True)
class DecontaminationSettings:
    """A passage is contaminated if the weighted similarity of its `width`-word shingles is at least `min_similarity`.

    `measure` is either `jaccard`, computed over shingle sets, or `coverage`: the fraction of the item's words covered
    by a shared shingle, with each word taking its highest shingle weight. Under `jaccard`, one changed word affects
    `width` shingles in both sets, so short items can be missed. Under `coverage`, usually only that word is lost.

    Fingerprints within a Hamming distance of `radius` produce candidate passages. The index and items are broadcast if
    the index has at most `index_rows` narrow rows (about 400 per item). `index_rows` affects only performance.
    """

    width: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    index_rows: int = 2_000_000
    measure: str = "jaccard"

    def __post_init__(self):
        if self.measure not in ("jaccard", "coverage"):
            raise ValueError("measure must be jaccard or coverage")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the most similar passage for each document and benchmark item (`item_id`, `text`) it contains.

    Ties go to the earliest passage. Output columns are `DOCUMENT_KEY`, `item_id`, `start` (zero-based word offset),
    `passage` and `similarity`. Case, punctuation and whitespace are ignored, and a copy that differs only in those is
    always detected. A shingle's weight is one over the number of items containing it, so shared instructions are not
    flagged as contamination. Shingles absent from the item have a weight of one.

    A match is independent of other items, except those that share a shingle with the matched item. Texts are never
    truncated. Documents and items that are null or have no words never match, and the result is empty if either input
    is empty. Duplicate rows in either input count once. No other columns are read.
    """
    window_expr = f"int(greatest(least(({STABLE_WORD_COUNT_EXPR} + 2 - stride) DIV 4 * 4 - 1, {MAX_WINDOW_WORDS}), 1)) AS window"
    items = materialize(
        _prepare_items(benchmark, settings.width).selectExpr(
            "*", f"{STRIDE_EXPR} AS stride", window_expr
        )
    )
    window_configs = items.select("stride", "window").distinct().collect() or [(1, 1)]
    strides, window_sizes = (
        sorted(set(values)) for values in zip(*window_configs, strict=True)
    )

    index = materialize(_build_fingerprint_index(items, window_sizes, settings.radius))
    if index.count() <= settings.index_rows:
        window_starts = _explode_window_starts(
            _tokenize_documents(docs), f"sequence(0, size(hashes), {strides[0]})"
        )
        matches = _match_windows(
            _compute_fingerprints(window_starts, window_sizes),
            F.broadcast(index),
            settings.radius,
        )
        candidate_pairs = _extract_passages(_align_matches(matches)).join(
            F.broadcast(items.select(*ITEM_COLUMNS)), "item"
        )
    else:
        candidate_docs = materialize(
            _find_candidate_documents(docs, items, strides[0], settings)
        )
        passages = materialize(
            _find_passages_by_shuffle_join(
                candidate_docs, index, window_sizes, settings.radius
            )
        )
        candidate_pairs = salted_join(
            passages, items.select(*ITEM_COLUMNS), "item", DOCUMENT_KEY
        )

    best_match_expr = "max_by(struct(start, passage, similarity), struct(similarity, -start, passage)) AS best"
    best_matches = aggregate_by(
        materialize(_verified(candidate_pairs, settings)),
        [*DOCUMENT_KEY, "item_id"],
        best_match_expr,
    )
    return best_matches.select(*DOCUMENT_KEY, "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop rows that contain any `benchmark` item, leaving the columns unchanged."""
    contaminated_keys = (
        find_contamination(docs, benchmark, settings).select(*DOCUMENT_KEY).distinct()
    )
    return join_to_documents(
        docs, prepare_skew_join_lookup(contaminated_keys), "left_anti"
    )


def _build_shingles(words: str, width: int) -> str:
    """Build a SQL expression for the `width`-word shingles, in order. Shorter input yields a single shingle."""
    starts_expr = f"sequence(1, greatest(size({words}) - {width - 1}, 1))"
    return f"transform({starts_expr}, place -> array_join(slice({words}, place, {width}), ' '))"


def _prepare_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item with a surrogate key, its `words` and its `weighted` shingles in order."""
    tokenized = (
        benchmark.selectExpr("item_id", f"{WORDS_EXPR} AS words")
        .filter("size(words) > 0")
        .distinct()
    )
    items = tokenized.selectExpr("*", "xxhash64(item_id, words) AS item")
    explode_expr = f"posexplode({_build_shingles('words', width)}) AS (place, shingle)"
    shingles = items.selectExpr("item", "xxhash64(words) AS version", explode_expr)
    weights = aggregate_by(
        shingles, ["shingle"], "1 / count(DISTINCT version) AS weight"
    )
    weighted_expr = "array_sort(collect_list(struct(place, struct(shingle, weight) AS entry))).entry AS weighted"
    return items.join(
        aggregate_by(shingles.join(weights, "shingle"), ["item"], weighted_expr), "item"
    )


def _compute_fingerprints(
    window_starts: DataFrame, window_sizes: list[int]
) -> DataFrame:
    """Fingerprint each window. Single-word windows exclude the next word, since an item may be one short word."""
    fingerprint = F.expr("if(size = 1, xxhash64(get(words, start)), fingerprint)")
    return with_window_fingerprints(window_starts, window_sizes).withColumn(
        "fingerprint", fingerprint
    )


def _build_fingerprint_index(
    items: DataFrame, window_sizes: list[int], radius: int
) -> DataFrame:
    hashed = items.selectExpr(
        "item", "stride", "window", "words", f"{hash_words('words')} AS hashes"
    )
    window_starts = hashed.selectExpr(
        "*", "explode(sequence(0, size(hashes) - window)) AS start"
    )
    windows = _compute_fingerprints(window_starts, window_sizes).filter("size = window")
    return with_probe_keys(windows, radius).selectExpr(
        "key",
        "item",
        "stride",
        "start AS offset",
        "size(hashes) AS item_words",
        "fingerprint AS item_fingerprint",
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).selectExpr(*DOCUMENT_KEY, f"{WORDS_EXPR} AS words")


def _explode_window_starts(tokenized: DataFrame, starts_expr: str) -> DataFrame:
    return tokenized.selectExpr("*", f"{hash_words('words')} AS hashes").selectExpr(
        "*", f"explode({starts_expr}) AS start"
    )


def _match_windows(windows: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join windows to index entries within Hamming distance `radius`, with one row per matching block key."""
    return (
        with_block_keys(windows)
        .join(index, "key")
        .filter(f"bit_count(fingerprint ^ item_fingerprint) <= {radius}")
    )


def _align_matches(matches: DataFrame) -> DataFrame:
    """Keep windows aligned to their item's stride and add `origin`, the word offset where the item would start."""
    return matches.filter("start % stride = 0").selectExpr(
        "*", "start - offset AS origin"
    )


def _extract_passages(aligned: DataFrame) -> DataFrame:
    """Extract the passage that the full item would span at each alignment."""
    passage_expr = "array_join(slice(words, greatest(origin, 0) + 1, item_words + least(origin, 0)), ' ')"
    return aligned.selectExpr(
        *DOCUMENT_KEY,
        "item",
        "bigint(greatest(origin, 0)) AS start",
        f"{passage_expr} AS passage",
    )


def _find_candidate_documents(
    docs: DataFrame, items: DataFrame, stride: int, settings: DecontaminationSettings
) -> DataFrame:
    """Return documents that may share a shingle with an item, with their `words` and the nearby window `starts`.

    Texts are divided into tiles at least as long as the longest item, so a contaminated passage's windows start in a
    shared shingle's tile or an adjacent one. If `min_similarity` is zero or less, no windows can be pruned.
    """
    if settings.min_similarity <= 0:
        return _tokenize_documents(docs).selectExpr(
            "*", f"sequence(0, size(words), {stride}) AS starts"
        )
    tile_size = (
        stride
        * items.selectExpr(f"coalesce(ceil(max(size(words)) / {stride}), 1)").first()[0]
    )
    positions = find_shared_shingle_positions(
        _tokenize_documents(docs), DOCUMENT_KEY, items, settings.width
    )
    nearby_tiles_expr = f"explode(sequence(greatest(place DIV {tile_size} - 1, 0), place DIV {tile_size} + 1)) AS tile"
    tiles = aggregate_by(
        positions.selectExpr("*", nearby_tiles_expr),
        DOCUMENT_KEY,
        f"collect_set(int(tile * {tile_size})) AS firsts",
    )
    texts = join_to_documents(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        prepare_skew_join_lookup(tiles),
        "inner",
    )
    starts_expr = f"flatten(transform(firsts, word -> sequence(word, word + {tile_size - 1}, {stride}))) AS starts"
    return texts.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", f"{WORDS_EXPR} AS words", starts_expr
    )


def _find_passages_by_shuffle_join(
    candidate_docs: DataFrame, index: DataFrame, window_sizes: list[int], radius: int
) -> DataFrame:
    """Extract candidate passages using a shuffle join. Fingerprints are deduplicated across documents before lookup."""
    candidate_docs = candidate_docs.withColumn("document", F.struct(*DOCUMENT_KEY))
    fingerprinted = _compute_fingerprints(
        _explode_window_starts(candidate_docs, "starts").drop("starts"), window_sizes
    )
    windows = materialize(
        fingerprinted.selectExpr(
            "document", "start", "struct(size, fingerprint) AS window"
        )
    )
    block_matches = _match_windows(
        windows.select("window").distinct().select("window", "window.*"), index, radius
    )
    matches = materialize(
        block_matches.select(
            "window", "item", "stride", "offset", "item_words"
        ).distinct()
    )
    aligned = _align_matches(salted_join(windows, matches, "window", ["document"]))
    alignments = aggregate_by(
        aligned,
        ["document"],
        "collect_set(struct(item, origin, item_words)) AS alignments",
    )
    return _extract_passages(
        candidate_docs.join(alignments, "document").selectExpr(
            *DOCUMENT_KEY, "words", "inline(alignments)"
        )
    )


def _verified(
    candidate_pairs: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    tokenized = candidate_pairs.selectExpr("*", "split(passage, ' ') AS words")
    shingled = tokenized.selectExpr(
        "*",
        select_with_barrier(
            f"array_distinct({_build_shingles('words', settings.width)}) shingles"
        ),
    )
    scored = (
        _with_jaccard(shingled)
        if settings.measure == "jaccard"
        else _with_coverage(shingled, settings.width)
    )
    contaminated = scored.filter(F.col("similarity") >= settings.min_similarity)
    return contaminated.select(
        *DOCUMENT_KEY, "item_id", "start", "passage", "similarity"
    )


def _with_jaccard(candidate_pairs: DataFrame) -> DataFrame:
    sum_weights = "aggregate({}, 0D, (total, entry) -> total + entry.weight)".format
    with_item_shingles = candidate_pairs.selectExpr(
        "*", select_with_barrier("array_sort(array_distinct(weighted)) AS own")
    )
    with_intersection = with_item_shingles.selectExpr(
        "*",
        select_with_barrier(
            "filter(own, entry -> array_contains(shingles, entry.shingle)) AS shared"
        ),
    )
    union_weight_expr = f"{sum_weights('own')} + (size(shingles) - size(shared))"
    return with_intersection.selectExpr(
        "*", f"{sum_weights('shared')} / ({union_weight_expr}) AS similarity"
    )


def _with_coverage(candidate_pairs: DataFrame, width: int) -> DataFrame:
    def sum_word_weights(weights_col: str) -> str:
        max_weight_expr = f"array_max(slice({weights_col}, greatest(word - {width - 1}, 1), least(word, {width})))"
        return f"aggregate(sequence(1, size({weights_col}) + {width - 1}), 0D, (total, word) -> total + {max_weight_expr})"

    shared_weights_expr = "transform(weighted, entry -> if(array_contains(shingles, entry.shingle), entry.weight, 0D)) AS shared"
    with_weights = candidate_pairs.selectExpr(
        "*", select_with_barrier(shared_weights_expr, "weighted.weight AS own")
    )
    return with_weights.selectExpr(
        "*", f"{sum_word_weights('shared')} / {sum_word_weights('own')} AS similarity"
    )
