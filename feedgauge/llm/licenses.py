"""Detect license notices in documents using only built-in Spark functions.

Words are lowercased alphanumeric runs, so comment markers and line breaks are ignored. A shingle is a word bigram.
A notice is much shorter than its document, so whole-document MinHash would miss it. Instead, documents are split into
overlapping windows, and templates into chunks small enough to fit inside one window wherever the notice starts.
MinHash LSH generates candidate locations, which are then verified by computing the template's exact containment.
"""

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from feedgauge.functions.numbers import integer_divide
from feedgauge.llm.corpus import ROW_KEY, texts_with_hash, text_or_empty
from feedgauge.scratch import (
    BROADCAST_ROWS,
    prepare_lookup_table,
    new_scratch_path,
    materialize_to_parquet,
)

# Lengths are measured in shingles.
WINDOW_SIZE = 8
WINDOW_STRIDE = 4
TEMPLATE_CHUNK_SIZE = 4
MIN_TEMPLATE_LENGTH = 2

_SHINGLE_COLUMNS = [f"shingle_{i}" for i in range(WINDOW_SIZE)]


def compute_num_bands(
    max_miss_rate: float, containment: float, rows_per_band: int = 1
) -> int:
    """Return the number of LSH bands needed for a false negative probability of at most `max_miss_rate`.

    If a text contains a fraction `containment` of a template, it contains at least that fraction of one of its
    chunks. This gives a lower bound on the Jaccard similarity between that chunk and its window, and therefore on the
    probability that they collide in a band.
    """
    min_overlaps = {
        size: ceil(containment * size)
        for size in range(MIN_TEMPLATE_LENGTH, TEMPLATE_CHUNK_SIZE + 1)
    }
    min_similarity = min(
        overlap / (WINDOW_SIZE + size - overlap)
        for size, overlap in min_overlaps.items()
    )
    return ceil(log(max_miss_rate) / log(1 - min_similarity**rows_per_band))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    *,
    containment: float = 0.8,
    max_miss_rate: float = 1e-6,
    rows_per_band: int = 1,
) -> DataFrame:
    """Return the best match per text and license as `(doc_id, text_hash, license, containment, start_word, end_word)`.

    `templates` must have `license` and `text` columns. A match contains at least a fraction `containment` of a
    template's distinct shingles. When matches overlap, as with two versions of a license, only those with the highest
    containment are kept, including ties. Texts without a match, including null and empty texts, produce no rows, and
    duplicate rows are reported once. Templates with fewer than three words never match.
    """
    folder = new_scratch_path(docs.sparkSession, "licenses")
    shingled = templates.select(
        col("license"),
        _build_shingles(_extract_words(text_or_empty(templates))).alias("shingles"),
    )
    valid_templates = shingled.where(
        F.size(array_distinct("shingles")) >= MIN_TEMPLATE_LENGTH
    ).distinct()
    templates = materialize_to_parquet(
        valid_templates.withColumn("template", xxhash64("license", "shingles")),
        f"{folder}/templates",
    )
    lsh_params = (
        compute_num_bands(max_miss_rate, containment, rows_per_band),
        rows_per_band,
    )
    index = materialize_to_parquet(
        _with_signatures(_chunk_templates(templates), *lsh_params), f"{folder}/index"
    )
    candidates = _find_candidates(
        _with_signatures(_build_windows(docs), *lsh_params), index, containment, folder
    )
    return _select_best_matches(
        _verify_candidates(docs, candidates, templates).where(
            col("containment") >= containment
        )
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return array_compact(
        zip_with(words, next_words, lambda left, right: concat(left, lit(" "), right))
    )


def _build_windows(docs: DataFrame) -> DataFrame:
    """Return one row per window and one column per shingle.

    Unlike higher-order array functions, separate columns compile into a single tight loop.
    """
    words = [get("words", col("start") + i) for i in range(WINDOW_SIZE + 1)]
    shingles = (
        xxhash64(words[i], words[i + 1]).alias(name)
        for i, name in enumerate(_SHINGLE_COLUMNS)
    )
    return (
        texts_with_hash(docs)
        .select(*ROW_KEY, _extract_words(col("text")).alias("words"))
        .withColumn(
            "start", explode(sequence(lit(0), F.size("words"), lit(WINDOW_STRIDE)))
        )
        .select(*ROW_KEY, "start", *shingles)
    )


def _chunk_templates(templates: DataFrame) -> DataFrame:
    """Split templates into chunks of nearly equal length, repeating shingles to fill all window columns."""
    length = F.size("shingles")
    num_chunks = F.ceil(length / TEMPLATE_CHUNK_SIZE)
    start, end = (
        integer_divide((col("number") + step) * length, num_chunks).cast("int")
        for step in (0, 1)
    )
    pairs = (
        split(get("shingles", start + i % (end - start)), " ")
        for i in range(WINDOW_SIZE)
    )
    return templates.withColumn(
        "number", explode(sequence(lit(0), num_chunks - 1))
    ).select(
        "template",
        length.alias("length"),
        start.alias("offset"),
        *(
            xxhash64(pair[0], pair[1]).alias(name)
            for pair, name in zip(pairs, _SHINGLE_COLUMNS)
        ),
    )


def _with_signatures(df: DataFrame, num_bands: int, rows_per_band: int) -> DataFrame:
    """Explode to one row per LSH band, with the band's MinHash `signature` and the shingle hashes in `held`."""
    seeds = (col("band") * rows_per_band + row for row in range(rows_per_band))
    min_hashes = (
        least(*(xxhash64(col(name).bitwiseXOR(seed)) for name in _SHINGLE_COLUMNS))
        for seed in seeds
    )
    return (
        df.withColumn("band", explode(lit(list(range(num_bands)))))
        .withColumns(
            {"signature": xxhash64(*min_hashes), "held": array(*_SHINGLE_COLUMNS)}
        )
        .drop("band", *_SHINGLE_COLUMNS)
    )


def _find_candidates(
    windows: DataFrame, index: DataFrame, containment: float, folder: str
) -> DataFrame:
    """Return the candidate template start positions, in `places`, for each text with a hit.

    There are more signatures than words, so the index is broadcast in blocks of bounded size to avoid shuffling them.
    """
    index = index.withColumn("piece", array_distinct("held")).drop("held")
    contains_chunk = (
        F.size(array_intersect("piece", "held")) >= F.size("piece") * containment
    )
    template_start = col("start") - col("offset")
    num_blocks = max(ceil(index.count() / BROADCAST_ROWS), 1)
    for block in range(num_blocks):
        hits = (
            windows.join(
                broadcast(index.where(pmod(xxhash64("piece"), num_blocks) == block)),
                "signature",
            )
            .where(contains_chunk)
            .groupBy(
                *ROW_KEY,
                "template",
                "length",
                floor(template_start / (col("length") + WINDOW_SIZE)).alias("stretch"),
            )
            .agg(
                F.min(template_start).alias("earliest"),
                F.max(template_start).alias("latest"),
            )
        )
        hits.write.parquet(f"{folder}/hits", mode="append")
    all_hits = index.sparkSession.read.schema(hits.schema).parquet(f"{folder}/hits")
    candidates = collect_set(struct("template", "length", "earliest", "latest")).alias(
        "places"
    )
    return materialize_to_parquet(
        all_hits.groupBy(*ROW_KEY).agg(candidates), f"{folder}/places"
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compute each candidate's exact containment, widening its span by half the template to allow for insertions."""
    margin = WINDOW_SIZE + (col("length") / 2).cast("int")
    span_start = greatest(col("earliest") - margin, lit(0))
    span_words = F.slice(
        "words",
        span_start + 1,
        col("latest") + WINDOW_SIZE + col("length") + margin - span_start,
    )
    shared_shingles = array_intersect("nearby", "shingles")
    # A notice may end with repeated shingles, so extend the match while the next shingle is in the template.
    last_new_position = array_position(
        "nearby", try_element_at("shared", lit(-1))
    ).cast("int")
    trailing_shingles = F.slice("nearby", last_new_position + 1, F.size("shingles"))
    in_template = transform(
        trailing_shingles, lambda shingle: array_contains("shingles", shingle)
    )
    match_end = last_new_position + array_position(
        array_append(in_template, False), False
    )
    return (
        texts_with_hash(docs)
        .select(struct(*ROW_KEY).alias("row"), "text")
        .join(
            prepare_lookup_table(
                candidates.select(struct(*ROW_KEY).alias("row"), "places"),
                F.size("places"),
            ),
            "row",
        )
        .select("row.*", "places", _extract_words(col("text")).alias("words"))
        .select(*ROW_KEY, "words", inline("places"))
        .select(
            *ROW_KEY,
            "template",
            span_start.alias("since"),
            _build_shingles(span_words).alias("nearby"),
        )
        .join(prepare_lookup_table(templates, F.size("shingles")), "template")
        .withColumn("shared", shared_shingles)
        .select(
            *ROW_KEY,
            "license",
            (F.size("shared") / F.size(array_distinct("shingles"))).alias(
                "containment"
            ),
            (col("since") + array_position("nearby", get("shared", 0)) - 1).alias(
                "start_word"
            ),
            (col("since") + match_end).alias("end_word"),
        )
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the highest-containment matches in each group of overlapping matches, then the best match per license."""
    position_window = Window.partitionBy(*ROW_KEY).orderBy("start_word")
    max_prior_end = F.max("end_word").over(
        position_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    passage_start = when(
        col("start_word") >= coalesce(max_prior_end, lit(0)), col("start_word")
    )
    best_match = min_by(
        struct("containment", "start_word", "end_word"),
        struct(-col("containment"), "start_word"),
    )
    return (
        matches.withColumn("passage", passage_start)
        .withColumn("passage", F.max("passage").over(position_window))
        .withColumn(
            "most", F.max("containment").over(Window.partitionBy(*ROW_KEY, "passage"))
        )
        .where("containment = most")
        .groupBy(*ROW_KEY, "license")
        .agg(best_match.alias("best"))
        .select(*ROW_KEY, "license", "best.*")
    )
