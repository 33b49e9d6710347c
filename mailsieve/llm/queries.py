"""Jobs over a folder of Parquet tables, each applying one corpus operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm import decontamination, kneser_ney, language_id, line_dedup, mixing, personal_data, sharding, simhash, top_k, warc
from mailsieve.session import materialize

SHARDS = 8
MAX_REPEATS = 3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rising_weights(names: list) -> list[int]:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in order of their names."""
    return [1 + i % 3 for i in range(len(names))]


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    The targets share the corpus size by the sources' weights. ``taken`` counts
    a document's words once for each time that the mix takes it.
    """
    docs = table(spark, folder, "documents")
    sized = materialize(
        docs.select("doc_id", "source", F.array("source").alias("sources"), mixing.word_count(F.col("text")).alias("size")),
        "sizes",
    )
    patterns, sources = mixing.plan_mix(sized, rising_weights, max_repeats=MAX_REPEATS)
    mixed = mixing.apply_mix(sized, F.col("sources"), F.col("size"), patterns)
    per_source = F.broadcast(sources.withColumnRenamed("source", "_source"))  # bounded by the planner
    return mixed.join(per_source, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read these back, and tell what each page's record holds."""
    pages = warc.mark_revisits(table(spark, folder, "pages"), F.col("html"))
    archives = warc.write_archives(pages, warc.archive_folder(spark))
    key = lambda name: F.regexp_extract(name, "^urn:record:(-?[0-9]+)$", 1)
    number = lambda name: F.when(key(name) != "", key(name)).cast("bigint")
    return warc.read_archives(archives, with_payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri",
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of eight, its place there, and its shard if a ninth is appended."""
    placed = sharding.place_in_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = table(spark, folder, "documents")
    found = decontamination.find_items(F.col("text"), table(spark, folder, "benchmark"))
    scanned = docs.select("doc_id", found.alias("found")).withColumn("n_hit", decontamination.hit_words(F.col("found")))
    return scanned.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        "n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(parts: int) -> Column:
    """True for the documents of one in ``parts`` folds, by checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on the documents outside one fold of four."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(4).alias("held_out"))
    model = language_id.train(docs.filter("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.identify(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, over all vectors."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), top_k.quantised(F.col("embedding")).alias("vector")
    )
    return top_k.top_k(vectors, F.col("id") % 20 == 0, k=20)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: by fixed patterns alone, and with what contexts add to them."""
    found = personal_data.find_identifiers(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.written(F.col("fixed")), 256).alias("base_sha256"),
        personal_data.written(F.concat("fixed", "added")).alias("spans"),
        F.size("added").cast("bigint").alias("n_added"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a trigram model of the documents outside one fold of seven."""
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out(7).alias("held_out"))
    model = kneser_ney.train(F.col("text"), docs.filter("not held_out"))
    found = docs.select("doc_id", "held_out", kneser_ney.score(spark, F.col("text"), model).alias("found"))
    tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return found.select("doc_id", "held_out", "found.n_tokens", "found.n_known", tokens, "found.base_score", "found.score")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because at least ten documents hold them, and a digest of what stays."""
    docs = table(spark, folder, "documents")
    index = line_dedup.add(line_dedup.create(spark, widespread=10), docs)
    cleaned = line_dedup.drop_widespread_lines(docs.select("doc_id", "text"), index)
    kept = F.sha2(F.coalesce("cleaned.text", F.lit("")), 256)
    return cleaned.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped", kept.alias("kept_sha256"))
