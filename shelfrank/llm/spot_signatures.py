"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, SIGIR 2008).

A signature is a common word (the anchor) plus the chain of content words that follows it. Anchors are frequent in
prose and rare in menus and adverts, so the signature set represents a page's main content. Sets are partitioned by
length and compared by Jaccard similarity, with a length filter that often avoids computing the intersection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_prepend,
    asc_nulls_first,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shelfrank.llm.columns import bind, sanitise_text, with_fields
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.runtime import stored

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "a",
    "an",
    "the",
    "is",
    "are",
    "was",
    "were",
    "be",
    "der",
    "die",
    "das",
    "den",
    "dem",
    "ein",
    "eine",
    "ist",
    "sind",
    "war",
    "le",
    "la",
    "les",
    "un",
    "une",
    "des",
    "est",
    "sont",
    "el",
    "los",
    "las",
    "una",
    "es",
    "son",
)

# Other function words in those languages, skipped when building an anchored chain.
STOP_WORDS = (
    "and",
    "as",
    "at",
    "by",
    "for",
    "from",
    "in",
    "it",
    "of",
    "on",
    "or",
    "that",
    "this",
    "to",
    "with",
    "auf",
    "für",
    "im",
    "mit",
    "nicht",
    "sich",
    "und",
    "von",
    "zu",
    "au",
    "avec",
    "dans",
    "de",
    "du",
    "en",
    "et",
    "par",
    "pas",
    "pour",
    "que",
    "qui",
    "sur",
    "al",
    "con",
    "del",
    "no",
    "para",
    "por",
    "se",
    "su",
    "y",
)

# Floating-point tolerance, so that a product such as 0.8 * 5 is not rounded up to the next integer.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Settings and column expressions for extracting and comparing spot signatures.

    Attributes:
        chain_length: number of content words per signature. A chain at the end of a text may be shorter.
        spot_distance: stride between the content words in a chain.
        threshold: minimum Jaccard similarity for two sets to match.
        long_stretch: minimum length of a span without anchors for every word in it to start a chain.
    """

    chain_length: int = 4
    spot_distance: int = 1
    threshold: float = 0.8
    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    long_stretch: int = 50

    def __post_init__(self) -> None:
        if min(self.chain_length, self.spot_distance) < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "Chains need a length and a distance of at least 1, and a threshold between 0 and 1."
            )

    def signatures(self, text: Column | str) -> Column:
        """Return a text's distinct signatures as a sorted array of 64-bit hashes.

        Words are lowercased runs of letters and digits. If a span without an anchored chain is long or covers most of
        the text, every word in it starts a chain. This keeps an anchor in a footer from masking the preceding text,
        and means that only a text without words yields an empty set.
        """

        def extract_signatures(words: Column) -> Column:
            def combine_chains(anchored: Column) -> Column:
                return concat(
                    anchored["chain"], self._unanchored(words, anchored["place"])
                )

            return bind(self._anchored(words), combine_chains)

        words = regexp_extract_all(
            lower(sanitise_text(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return sort_array(array_distinct(bind(words, extract_signatures)))

    def partition(self, signatures: Column) -> Column:
        """Return a set's length partition. Bounds grow by ``1 / threshold``, so matches are at most one apart."""
        log_growth = -math.log(self.threshold) + _EPSILON
        return floor(log(greatest(size(signatures), lit(1))) / log_growth).cast("int")

    def similarity(
        self, left: Column, right: Column, min_similarity: float = 0.0
    ) -> Column:
        """Return the exact Jaccard similarity (1 for two empty sets), or null if it is below ``min_similarity``.

        The length ratio is an upper bound on the similarity, so pairs it rules out are never intersected.
        """
        min_size = least(size(left), size(right))
        max_size = greatest(size(left), size(right))

        def compute_jaccard(n_shared: Column) -> Column:
            jaccard = n_shared / (min_size + max_size - n_shared)
            return when(jaccard >= min_similarity, jaccard)

        exact_similarity = bind(size(array_intersect(left, right)), compute_jaccard)
        return when(max_size == 0, 1.0).when(
            min_size / max_size >= min_similarity, exact_similarity
        )

    def match(self, left: Column, right: Column) -> Column:
        """Return whether two sets meet the threshold, checking length partition, then length, then overlap."""
        are_neighbours = F.abs(self.partition(left) - self.partition(right)) <= 1
        return are_neighbours & self.similarity(left, right, self.threshold).isNotNull()

    def _chain(self, anchor: Column, words: Column, start: Column) -> Column:
        offsets = range(
            self.spot_distance - 1,
            self.chain_length * self.spot_distance,
            self.spot_distance,
        )
        return xxhash64(anchor, *(get(words, start + offset) for offset in offsets))

    def _unanchored(self, words: Column, anchor_positions: Column) -> Column:
        def build_span_chains(prev_anchor: Column, next_anchor: Column) -> Column:
            length = next_anchor - prev_anchor - 1
            positions = sequence(prev_anchor + 1, next_anchor - 1)
            chains = transform(
                positions, lambda pos: self._chain(words[pos], words, pos + 1)
            )
            is_long = (length >= max(self.long_stretch, 1)) | (2 * length > size(words))
            return when(is_long, chains).otherwise(array())

        span_bounds = array_prepend(anchor_positions, -1), array_append(
            anchor_positions, size(words)
        )
        return flatten(zip_with(*span_bounds, build_span_chains))

    def _anchored(self, words: Column) -> Column:
        """Return the position (``place``) and hash (``chain``) for each anchor followed by a content word."""

        def is_function_word(word: Column) -> Column:
            return word.isin(*self.anchors, *self.stop_words)

        def build_chains(content_words: Column) -> Column:
            # Function word n is preceded by n function words, so pos - n is the index of the next content word.
            def build_chain(pos: Column, n: Column) -> Column:
                starts_chain = words[pos].isin(*self.anchors) & (
                    pos - n < size(content_words)
                )
                chain = self._chain(words[pos], content_words, pos - n)
                return when(
                    starts_chain, struct(pos.alias("place"), chain.alias("chain"))
                )

            positions = array_compact(
                transform(words, lambda word, pos: when(is_function_word(word), pos))
            )
            return array_compact(transform(positions, build_chain))

        return bind(F.filter(words, lambda word: ~is_function_word(word)), build_chains)


def fingerprint_documents(docs: DataFrame, method: SpotSigs = SpotSigs()) -> DataFrame:
    """Add the ``signatures`` and ``length_partition`` columns.

    Identical texts get identical sets, and an empty text gets an empty set. Rows are processed independently,
    regardless of their ids.
    """

    def build_fingerprint(signatures: Column) -> Column:
        return struct(
            signatures.alias("signatures"),
            method.partition(signatures).alias("length_partition"),
        )

    return with_fields(docs, bind(method.signatures("text"), build_fingerprint))


def signatures_to_hex(signatures: Column) -> Column:
    """Format a signature set as a space-separated string of 16-digit hexadecimal values."""
    return lower(
        concat_ws(" ", transform(signatures, lambda value: lpad(F.hex(value), 16, "0")))
    )


def find_matches(
    queries: DataFrame, docs: DataFrame, method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Find near-duplicates of the queries in a corpus, returning ``query_id``, ``doc_id`` and ``similarity``.

    Every pair at or above the threshold is returned exactly once. Signature sets are deduplicated first, so duplicate
    documents are indexed and compared only once. Texts without words and rows with a null id never match. If several
    texts share an id, the highest similarity is used.
    """
    (query_to_set, wanted), (doc_to_set, sets) = (
        _deduplicate_signature_sets(df, method) for df in (queries, docs)
    )
    candidates = stored(_candidates(wanted, sets, method))
    pairs = salted_join(candidates, sets.select("set_id", "signatures"), "set_id")
    query_sets = wanted.select("set_id", "signatures").toDF("wanted_id", "wanted")
    pairs = salted_join(pairs, query_sets, "wanted_id", sized_by=candidates)
    similarity = method.similarity(col("wanted"), col("signatures"), method.threshold)
    set_matches = pairs.select(
        "wanted_id", "set_id", similarity.alias("similarity")
    ).dropna()

    matches = set_matches.join(query_to_set.toDF("query_id", "wanted_id"), "wanted_id")
    return (
        matches.join(doc_to_set, "set_id")
        .groupBy("query_id", "doc_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def _deduplicate_signature_sets(
    docs: DataFrame, method: SpotSigs
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` to ``set_id`` mapping, and the distinct signature sets with their length partitions."""
    fingerprinted = fingerprint_documents(
        docs.select("doc_id", "text").dropna(subset="doc_id"), method
    )
    keyed = stored(
        fingerprinted.drop("text").withColumn(
            "set_id", unhex(md5(signatures_to_hex(col("signatures"))))
        )
    )
    return keyed.select("doc_id", "set_id").distinct(), stored(
        keyed.drop("doc_id").dropDuplicates(["set_id"])
    )


def _candidates(wanted: DataFrame, sets: DataFrame, method: SpotSigs) -> DataFrame:
    """Generate candidate (``wanted_id``, ``set_id``) pairs from an inverted index per length partition.

    Uses prefix filtering: under any global signature order, the prefixes of two matching sets overlap, so only
    prefixes are indexed. Ordering by ascending frequency keeps widely quoted passages out of the index.
    """
    signature = explode("signatures").alias("signature")
    n_signatures = size("signatures")
    prefix_length = (
        n_signatures - ceil(method.threshold * n_signatures - _EPSILON) + 1
    ).alias("n_listed")
    shared_counts = stored(
        sets.select(signature).groupBy("signature").count().filter(col("count") > 1)
    )
    n_shared = shared_counts.count()

    def build_prefix_index(df: DataFrame) -> DataFrame:
        entries = df.select("set_id", "length_partition", prefix_length, signature)
        rank = row_number().over(
            Window.partitionBy("set_id").orderBy(asc_nulls_first("count"), "signature")
        )
        ranked = lookup_join(
            entries, shared_counts, "signature", n_shared, "left"
        ).withColumn("place", rank)
        return ranked.filter(col("place") <= col("n_listed")).select(
            "set_id", "length_partition", "signature"
        )

    probe_partition = explode(
        sequence(col("length_partition") - 1, col("length_partition") + 1)
    )
    probes = (
        build_prefix_index(wanted)
        .withColumnRenamed("set_id", "wanted_id")
        .withColumn("length_partition", probe_partition)
    )
    return (
        build_prefix_index(sets)
        .join(probes, ["length_partition", "signature"])
        .select("wanted_id", "set_id")
        .distinct()
    )
