"""License detection using MinHash LSH over sliding windows, with candidates verified by exact containment.

Shingles are word bigrams, lowercased and without punctuation. Each window of shingles in a text is hashed into MinHash
bands, which are looked up in an index of all template windows. A hit gives a candidate start position for the template.
It becomes a match if enough of the template's shingles occur near that position and no higher-ranked match covers the
same words. Only built-in Spark functions are used.

Licenses in the same family can differ by a single word. A match is therefore labelled with a specific license only if
it contains most of the version shingles and most of the shingles that distinguish the template from each similar one.
Otherwise it is labelled with the family, such as ``GPL-like``.

Short templates use narrow windows and long templates use wide ones. The number of bands is chosen so that a window
retaining a ``threshold`` fraction of its shingles is retrieved with probability `TARGET_RECALL`. A verbatim copy shares
an identical window with its template and is always retrieved.

Each input row produces one output row. Null, empty and too-short texts have no license, and texts are never truncated.
Null and duplicate ids are allowed. Specific licenses rank above family matches, and matches are then ranked by highest
containment. Ties are broken by longest template, most band hits, template order, and earliest position. Other columns
are dropped, and empty input produces an empty result.
"""

import json
import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from towerlake.llm.batches import select_texts
from towerlake.llm.license_templates import TEMPLATES
from towerlake.operators.joins import broadcast_if_small
from towerlake.sources.scratch import materialize

TARGET_RECALL = 0.999
# The templates are broadcast, so their size is limited.
MAX_TEMPLATE_CHARS = 1_000_000


class WindowConfig(NamedTuple):
    """Sliding window settings: ``width`` and ``stride`` in shingles, and ``rows`` hashes per LSH band."""

    width: int
    stride: int
    rows: int

    def shortest(self) -> int:
        """Return the minimum number of consecutive shingles that contains a full window at any offset."""
        return self.width + self.stride - 1

    def collision(self, threshold: float) -> float:
        """Return the per-band collision probability for windows sharing a ``threshold`` fraction of their shingles."""
        overlap = math.ceil(threshold * self.width)
        return (overlap / (2 * self.width - overlap)) ** self.rows

    def bands(self, threshold: float) -> int:
        """Return the minimum number of bands for at least one to collide with probability `TARGET_RECALL`."""
        miss_prob = 1 - self.collision(threshold)
        return (
            math.ceil(math.log(1 - TARGET_RECALL) / math.log(miss_prob))
            if miss_prob
            else 1
        )


WINDOW_CONFIGS = (
    WindowConfig(width=2, stride=1, rows=4),
    WindowConfig(width=8, stride=4, rows=3),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each document's ``doc_id``, ``licenses`` (sorted alphabetically) and ``matches`` (sorted by position).

    Each match holds the ``license``, the template's ``containment``, and its span as ``first_word`` and ``n_words``.

    Args:
        templates: (license name, text) pairs. Each text must have at least three words.
        threshold: Minimum fraction of a template's shingles that must be present.
    """
    templates_df, texts = _build_templates_df(
        docs.sparkSession, templates
    ), select_texts(docs)
    # Scan the texts separately for each window config. A single combined scan is many times slower.
    hits = reduce(
        DataFrame.unionByName,
        (
            _find_candidates(texts, templates_df, config, threshold)
            for config in WINDOW_CONFIGS
        ),
    )
    hits = broadcast_if_small(
        materialize(hits.groupBy(hits.columns).agg(count("*").alias("votes")))
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    same_text = col("doc_id").eqNullSafe(col("hit_id")) & (
        col("text_hash") == col("hit_text")
    )
    # Tokenize each text only once, regardless of how many hits it has.
    candidates = texts.join(hits, same_text, "semi").select(
        "doc_id", "text_hash", _hash_words("text").alias("words")
    )
    verified = materialize(
        _verify_candidates(
            candidates.join(hits, same_text).join(broadcast(templates_df), "template"),
            threshold,
        )
    )
    matches = _select_best_matches(
        verified, longest=templates_df.agg(F.max(size("wording"))).first()[0] or 1
    )
    matches_or_empty = coalesce(
        "matches", array().cast(matches.schema["matches"].dataType)
    )
    license_names = array_sort(array_distinct(matches_or_empty["license"]))
    joined = texts.drop("text").join(matches, same_text, "left")
    return joined.select(
        "doc_id", license_names.alias("licenses"), matches_or_empty.alias("matches")
    )


def _build_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    if sum(len(name) + len(text) for name, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates may have {MAX_TEMPLATE_CHARS} characters in all"
        )
    templates_json = lit(
        json.dumps([{"license": name, "text": text} for name, text in templates])
    )
    exploded = posexplode(
        from_json(templates_json, "array<struct<license: string, text: string>>")
    )
    rows = (
        spark.range(0, 1, numPartitions=1)
        .select(exploded.alias("template", "pair"))
        .select("template", "pair.*")
    )
    templates_df = rows.select(
        "template", "license", _hash_words("text").alias("wording")
    )
    templates_df = templates_df.withColumn(
        "wanted", array_distinct(_hash_shingles(col("wording")))
    )
    if templates_df.filter(size("wording") <= WINDOW_CONFIGS[0].shortest()).count():
        raise ValueError("a template needs three words or more")
    return materialize(
        templates_df.join(_find_distinguishing_shingles(templates_df), "template")
    )


def _find_distinguishing_shingles(templates_df: DataFrame) -> DataFrame:
    """Return each template's distinguishing shingle sets as ``telling``.

    These are its version shingles and, for each similar template, the shingles which that template lacks. A similar
    template belongs to a different license and contains at least half of this template's shingles.
    """
    version_tokens = _hash_words(regexp_extract("license", r"-(\d+\.\d+)$", 1))
    version_shingles = F.filter(
        _hash_shingles(col("wording")),
        lambda _, i: array_contains(version_tokens, get("wording", i + 1)),
    )
    postings = templates_df.select(
        "template", "license", explode("wanted").alias("shingle")
    )
    shared = postings.join(
        postings.toDF("relative", "other_license", "shingle"), "shingle"
    ).filter("license != other_license")
    pairs = (
        shared.groupBy("template", "relative")
        .count()
        .join(templates_df, "template")
        .filter("2 * count >= size(wanted)")
    )
    similar = pairs.join(
        templates_df.select("template", "wanted").toDF("relative", "theirs"), "relative"
    )
    sets = templates_df.select("template", version_shingles.alias("set"))
    sets = sets.union(similar.select("template", array_except("wanted", "theirs")))
    return sets.groupBy("template").agg(
        collect_set(when(size("set") > 0, col("set"))).alias("telling")
    )


def _hash_words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens and hash each one."""
    return transform(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0),
        lambda word: xxhash64(word),
    )


def _hash_shingles(words: Column) -> Column:
    n_shingles = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, n_shingles),
        F.slice(words, 2, n_shingles),
        lambda first, second: xxhash64(first, second),
    )


def _explode_lsh_bands(
    df: DataFrame, words_col: str, config: WindowConfig, stride: int, threshold: float
) -> DataFrame:
    """Explode to one row per window and LSH band, with the window's word offset ``at`` and the band's hash ``key``."""
    last_start = size(words_col) - config.width - 1
    windows = df.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start, lit(stride))))
    )
    words = [get(words_col, col("at") + offset) for offset in range(config.width + 1)]
    shingles = {
        f"shingle_{offset}": xxhash64(words[offset], words[offset + 1])
        for offset in range(config.width)
    }
    banded = windows.withColumns(shingles).withColumn(
        "band", explode(lit(list(range(config.bands(threshold)))))
    )
    seeds = [col("band") * config.rows + row for row in range(config.rows)]
    minhashes = [
        least(*(xxhash64(seed, shingle) for shingle in shingles)) for seed in seeds
    ]
    return banded.withColumn("key", xxhash64(*minhashes))


def _find_candidates(
    texts: DataFrame, templates_df: DataFrame, config: WindowConfig, threshold: float
) -> DataFrame:
    """Find candidate start positions of the templates for which ``config`` is the widest window that fits."""
    n_shingles = size("wording") - 1
    upper_bounds = [
        other.shortest() for other in WINDOW_CONFIGS if other.width > config.width
    ]
    eligible = templates_df.filter(
        (n_shingles >= config.shortest())
        & (n_shingles < min(upper_bounds, default=MAX_TEMPLATE_CHARS))
    )
    index = _explode_lsh_bands(eligible, "wording", config, 1, threshold).select(
        "key", "template", col("at").alias("offset")
    )
    tokenized = texts.select(
        col("doc_id").alias("hit_id"),
        xxhash64("text").alias("hit_text"),
        _hash_words("text").alias("words"),
    )
    hits = _explode_lsh_bands(
        tokenized, "words", config, config.stride, threshold
    ).join(broadcast(index), "key")
    return hits.select(
        "hit_id", "hit_text", "template", (col("at") - col("offset")).alias("start")
    )


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Keep candidates that meet the containment threshold, padding each span to allow for inserted or deleted words."""
    n_words = size("wording")
    padding = floor(n_words * (1 - threshold)).cast("int")
    span_start = greatest(col("start") - padding, lit(0))
    span = F.slice(
        "words", span_start + 1, col("start") + n_words + padding - span_start
    )
    # The generator blocks pushdown, so each span is sliced before a row with the full word array can be copied.
    spans = candidates.withColumn("span", explode_outer(array(span))).drop("words")
    with_overlap = spans.withColumn(
        "present", array_intersect("wanted", _hash_shingles(col("span")))
    )

    containment = size("present") / size("wanted")
    is_specific = forall(
        "telling",
        lambda shingles: 2 * size(array_intersect(shingles, "present"))
        > size(shingles),
    )
    family = concat(regexp_replace("license", r"-\d.*", ""), lit("-like"))
    match = struct(
        when(is_specific, col("license")).otherwise(family).alias("license"),
        containment.alias("containment"),
        greatest("start", lit(0)).alias("first_word"),
        n_words.alias("n_words"),
    )
    rank = struct(
        ~is_specific, -containment, -n_words, -col("votes"), "template", "start"
    )
    verified = with_overlap.filter(containment >= threshold)
    return verified.select(
        struct("hit_id", "hit_text").alias("text"),
        match.alias("match"),
        rank.alias("rank"),
    )


def _select_best_matches(verified: DataFrame, longest: int) -> DataFrame:
    """Collect each text's matches, dropping any that a higher-ranked one overlaps by over half the shorter span.

    Matches are binned by start position, using the ``longest`` template length as the bin size, and are compared only
    with those in the same or adjacent bins.
    """
    current, other = col("match"), col("rival")
    bin_id = floor(current["first_word"] / longest)
    other_matches = verified.select(
        "text", explode(sequence(bin_id - 1, bin_id + 1)), "match", "rank"
    )
    other_matches = other_matches.toDF("rival_text", "stretch", "rival", "rival_rank")
    overlap_end = least(
        *(match["first_word"] + match["n_words"] for match in (current, other))
    )
    overlaps = 2 * (
        overlap_end - greatest(current["first_word"], other["first_word"])
    ) > least(current["n_words"], other["n_words"])
    same_bin = (col("text") == col("rival_text")) & (bin_id == col("stretch"))
    best_matches = verified.join(
        other_matches, same_bin & overlaps & (col("rival_rank") < col("rank")), "anti"
    )
    sorted_matches = sort_array(collect_list(struct(current["first_word"], current)))[
        "match"
    ]
    return (
        best_matches.groupBy("text")
        .agg(sorted_matches.alias("matches"))
        .select("text.*", "matches")
    )
