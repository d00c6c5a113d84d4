"""Benchmark contamination detection: find exact and near-duplicate items in documents by SimHash.

A window is a span of a document's words with the same length as some item. Items and windows are
bags of word shingles, weighted by inverse document frequency (IDF) over the items. The search has
three stages:

1. Windows with too few benchmark shingles to reach the threshold are pruned. This is lossless.
2. The rest get a 64-bit SimHash (Charikar, 2002). An index of the items' fingerprints, split into
   blocks, returns every item within the Hamming radius: some block must differ by no more than its
   share of the radius (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
   hashing", 2012).
3. Those candidates are verified by their exact weighted Jaccard similarity.

Adjacent windows differ by two shingles, so their contents are never materialized. Each segment of
consecutive windows is read once, and both the SimHash votes and the overlaps are running sums over
it. The cost of a leak is therefore linear in its length rather than quadratic.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.corpus import deduplicate_by_id
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.shaping import explode_structs, make_struct
from cohortflow.session import Scratch, materialize

FINGERPRINT_BITS = 64
WORD_PATTERN = r"[\p{L}\p{N}]+"
SEGMENT_KEYS = ["doc_id", "size", "first_start", "last_start"]
WINDOW_KEYS = [*SEGMENT_KEYS, "start"]
VOTE_COLUMNS = [f"vote{bit}" for bit in range(FINGERPRINT_BITS)]

# Start offsets of the windows containing at least ``needed`` of the sorted positions in ``places``.
# Each window is generated from the first position it contains. A document shorter than the item is
# treated as a single window.
DENSE_STARTS_SQL = """
    flatten(transform(
        filter(
            transform(slice(places, 1, size(places) - needed + 1), (place, i) -> struct(
                greatest(nvl(get(places, i - 1), -1) + 1, places[i + needed - 1] - size + 1) AS low,
                least(place, greatest(n_shingles - size, 0)) AS high
            )),
            starts -> starts.low <= starts.high
        ),
        starts -> sequence(starts.low, starts.high)
    ))
"""

# For each of a shingle's sorted positions in ``places``, the range [enters, leaves) of window
# starts that count it. A window counts only the first ``quota`` occurrences it contains.
COUNTED_SPANS_SQL = """
    transform(places, (place, i) -> struct(
        greatest(first_start, place - size + 1, get(places, i - quota) + 1) AS enters,
        place + 1 AS leaves
    ))
"""


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters: words per shingle, similarity threshold, Hamming radius and block count.

    An exact match has the same fingerprint as the item. A window with a similarity of 0.8 differs
    in about 10 bits, and in more than 19 with a probability of about 0.1%.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int = 19
    blocks: int = 5

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not 0 < self.threshold <= 1
            or self.radius < 0
            or self.blocks < 2
        ):
            raise ValueError(f"{self} is not a valid search")

    @property
    def bar(self) -> Fraction:
        """The threshold as a fraction, for comparisons without floating-point error."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def block_keys(self, max_flips: int) -> Column:
        """Explode ``fingerprint`` into a key per block and choice of up to ``max_flips`` flips."""
        bounds = [
            FINGERPRINT_BITS * block // self.blocks for block in range(self.blocks + 1)
        ]
        key_exprs = []
        for block, (low, high) in enumerate(zip(bounds, bounds[1:])):
            bits = [1 << bit for bit in range(high - low)]
            masks = (
                sum(flipped)
                for n_flips in range(max_flips + 1)
                for flipped in combinations(bits, n_flips)
            )
            base_key = f"(shiftrightunsigned(fingerprint, {low}) & {sum(bits)}L | {block << 32}L)"
            key_exprs.append(
                f"transform(array({', '.join(f'{m}L' for m in masks)}), m -> m ^ {base_key})"
            )
        return F.explode(F.expr(f"concat({', '.join(key_exprs)})"))


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    )


def _explode_shingles(tokenized: DataFrame, width: int, *keys: str) -> DataFrame:
    """Return one row per hashed ``width``-word shingle, with its position and the shingle count."""
    ngrams = F.arrays_zip(
        *(F.slice("words", offset + 1, F.col("n_shingles")) for offset in range(width))
    )
    return (
        tokenized.withColumn(
            "n_shingles", F.greatest(F.size("words") - width + 1, F.lit(0))
        )
        .select(*keys, "n_shingles", F.posexplode(ngrams).alias("place", "run"))
        .select(*keys, "n_shingles", "place", F.xxhash64("run").alias("shingle"))
    )


def _aggregate_bit_votes(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Sum, per key, the ``total`` weight and the weight of the shingles that have each bit set."""
    vote_exprs = (
        f"sum(weight * getbit(shingle, {bit})) AS {name}"
        for bit, name in enumerate(VOTE_COLUMNS)
    )
    return terms.groupBy(*keys).agg(
        F.sum("weight").alias("total"), *map(F.expr, vote_exprs)
    )


def _votes_to_fingerprints(votes: DataFrame, keys: list[str]) -> DataFrame:
    bit_exprs = (
        f"shiftleft(bigint(2 * {name} > total), {bit})"
        for bit, name in enumerate(VOTE_COLUMNS)
    )
    return votes.selectExpr(*keys, "total", f"{' | '.join(bit_exprs)} AS fingerprint")


def simhash(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``fingerprint`` and ``total`` weight of each bag of ``(shingle, weight)``."""
    return _votes_to_fingerprints(_aggregate_bit_votes(terms, keys), keys)


def _compute_weight_deltas(terms: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit ``weight`` deltas where each term occurrence enters and leaves the sliding window."""
    key_columns = [*SEGMENT_KEYS, *extra_columns]
    idf = F.col("rarity")
    enter_delta = make_struct(start=F.col("enters"), weight=idf)
    exit_delta = make_struct(start=F.col("leaves"), weight=-idf)
    return (
        terms.select(*key_columns, idf, F.inline(F.expr(COUNTED_SPANS_SQL)))
        .select(*key_columns, explode_structs(enter_delta, exit_delta))
        .where("start <= last_start")
    )


def sliding_simhash(terms: DataFrame) -> DataFrame:
    """Compute each window's :func:`simhash` from its segment's ``(shingle, rarity, places)``."""
    uncapped_terms = terms.withColumn("quota", F.col("size")).repartition(*SEGMENT_KEYS)
    vote_deltas = _aggregate_bit_votes(
        _compute_weight_deltas(uncapped_terms, "shingle"), WINDOW_KEYS
    )
    window_spec = f"PARTITION BY {', '.join(SEGMENT_KEYS)} ORDER BY start ROWS UNBOUNDED PRECEDING"
    running_sums = (
        f"sum({name}) OVER ({window_spec}) AS {name}"
        for name in ("total", *VOTE_COLUMNS)
    )
    return _votes_to_fingerprints(
        vote_deltas.selectExpr(*WINDOW_KEYS, *running_sums), WINDOW_KEYS
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: SearchConfig, scratch: Scratch
) -> DataFrame:
    """Join each window to every item of the same ``size`` within the Hamming radius."""
    index_keys = config.block_keys(config.radius // config.blocks).alias("block_key")
    item_fingerprint = F.col("fingerprint").alias("wanted")
    index = scratch.keep(items.select("item", "size", item_fingerprint, index_keys))
    probes = windows.withColumn("block_key", config.block_keys(0))
    return (
        skew_aware_join(probes, index, ["size", "block_key"])
        .withColumn("distance", F.expr("bit_count(fingerprint ^ wanted)"))
        .where(F.col("distance") <= config.radius)
        .drop("block_key", "fingerprint", "wanted")
        .distinct()
    )


def _find_candidate_segments(
    texts: DataFrame, item_terms: DataFrame, config: SearchConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``words`` covering windows whose share of benchmark shingles meets the threshold.

    All other shingles have the maximum weight, so that share is an upper bound on the similarity to
    any item. A segment has at most ``size`` window starts, so it is shorter than two items
    regardless of document length.
    """
    benchmark_shingles = scratch.keep(item_terms.select("shingle", "size").distinct())
    numerator, denominator = config.bar.as_integer_ratio()
    segments = scratch.keep(
        skew_aware_join(
            _explode_shingles(_with_words(texts), config.width, "doc_id"),
            benchmark_shingles,
            ["shingle"],
        )
        .groupBy("doc_id", "n_shingles", "size")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .withColumn(
            "needed",
            F.expr(f"int((size * {numerator}L + {denominator - 1}) div {denominator})"),
        )
        .where("size(places) >= needed")
        .selectExpr("doc_id", "size", f"explode({DENSE_STARTS_SQL}) AS start")
        .groupBy("doc_id", "size", F.expr("start div size"))
        .agg(F.min("start").alias("first_start"), F.max("start").alias("last_start"))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("size", "first_start", "last_start")).alias(
                "stretches"
            )
        )
    )
    n_words = f"last_start - first_start + size + {config.width - 1}"
    return (
        _with_words(skew_aware_join(texts, segments, ["doc_id"]))
        .select("doc_id", "words", F.inline("stretches"))
        .withColumn("words", F.expr(f"slice(words, first_start + 1, {n_words})"))
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each leak's best window as ``(doc_id, item_id, similarity, distance, first_word)``.

    Text is tokenized into lowercase runs of letters and digits, so matching ignores case, spacing
    and punctuation. ``first_word`` is zero-based, and ties are broken by the earliest window.

    A document or item that is null or shorter than one shingle matches nothing. Documents are never
    truncated, are deduplicated with :func:`deduplicate_by_id`, and their other columns are ignored.
    Duplicate items count once, and an item without an id is reported with a null ``item_id``. If
    either table is empty, so is the result.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    with Scratch() as scratch:
        keyed_items = benchmark.selectExpr(
            "item_id", "text", "xxhash64(text, item_id) AS item"
        )
        items, n_items = scratch.keep_counted(keyed_items.distinct())
        term_counts = scratch.keep(
            _explode_shingles(_with_words(items), config.width, "item", "item_id")
            .groupBy("item", "item_id", F.col("n_shingles").alias("size"), "shingle")
            .count()
        )
        doc_frequencies = scratch.keep(
            term_counts.groupBy("shingle").agg(F.count("*").alias("holders"))
        )

        def with_idf(terms: DataFrame) -> DataFrame:
            idf = F.expr(f"length(bin({n_items} div nvl(holders, 1)))")
            joined = skew_aware_join(terms, doc_frequencies, ["shingle"], "left")
            return scratch.keep(joined.withColumn("rarity", idf).drop("holders"))

        item_terms = with_idf(term_counts).withColumn(
            "weight", F.col("count") * F.col("rarity")
        )
        item_fingerprints = scratch.keep(
            simhash(item_terms, ["item", "item_id", "size"])
        )
        segments = _find_candidate_segments(texts, item_terms, config, scratch)
        terms = with_idf(
            _explode_shingles(segments, config.width, *SEGMENT_KEYS)
            .groupBy(*SEGMENT_KEYS, "shingle")
            .agg(F.expr("sort_array(collect_list(first_start + place)) AS places"))
        )
        candidates = scratch.keep(
            join_within_hamming_radius(
                sliding_simhash(terms), item_fingerprints, config, scratch
            )
        )
        return materialize(
            _select_best_matches(
                _add_overlap_weights(candidates, terms, item_terms),
                item_fingerprints,
                config.bar,
            )
        )


def _add_overlap_weights(
    candidates: DataFrame, terms: DataFrame, item_terms: DataFrame
) -> DataFrame:
    """Add ``shared``, the exact weighted overlap of each materialized candidate with its item."""
    pairs = candidates.select(*SEGMENT_KEYS, "item").distinct()
    item_term_counts = item_terms.selectExpr("item", "shingle", "int(count) AS quota")
    shared_terms = skew_aware_join(
        pairs.join(terms, SEGMENT_KEYS), item_term_counts, ["item", "shingle"]
    )
    window_spec = Window.partitionBy(*SEGMENT_KEYS, "item").orderBy("start")
    cumulative_window = window_spec.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        candidates.unionByName(
            _compute_weight_deltas(shared_terms, "item"), allowMissingColumns=True
        )
        .withColumn("shared", F.sum("weight").over(cumulative_window))
        .where(F.col("distance").isNotNull())
    )


def _select_best_matches(
    overlaps: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the best window per document and item, if its exact similarity meets the threshold."""
    item_totals = items.selectExpr("item", "item_id", "total AS item_total")
    best_match_expr = "max(struct(shared / either AS similarity, -start AS earliness, distance)) AS best"
    return (
        skew_aware_join(overlaps, item_totals, ["item"])
        .withColumn("either", F.expr("total + item_total - shared"))
        .where(f"shared * {threshold.denominator} >= either * {threshold.numerator}")
        .groupBy("doc_id", "item_id")
        .agg(F.expr(best_match_expr))
        .selectExpr("doc_id", "item_id", "best.*", "-best.earliness AS first_word")
        .drop("earliness")
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched ``item_ids`` and max ``similarity``."""
    leaks = (
        find_leaks(documents, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    doc_ids = documents.select("doc_id").dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "similarity",
    )
