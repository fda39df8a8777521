"""The corpus jobs over a folder of tables: ``documents``, ``benchmark``,
``pages`` and ``embeddings``, each a Parquet file or folder.

Every job reads whole tables and returns one row per document, page or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, language, main_text, personal_data, pieces, quality, search, sharding, simhash, substrings, urls

# Which sites are known; the classifier judges the rest.
URL_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats benchmark passages of 13 words; with a
    twentieth of its words or more it counts as contaminated."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.size("hit").cast("bigint")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by its URL.  The URLs that a rule covers
    are the labelled ones the classifier learns from."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    rule = urls.fitting_rule(URL_RULES, urls.host(F.col("url")), urls.path(F.col("url")))
    labelled = pages.select("url", rule["verdict"].alias("verdict")).where("verdict is not null").select("url", (F.col("verdict") == "allow").alias("allowed"))
    return urls.judge(pages, URL_RULES, urls.fit(labelled)).drop("url")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document's text, and whether to keep it."""
    docs = _table(spark, folder, "documents")
    return quality.score(docs, quality.fit(docs))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes each document into subword pieces and decodes it again."""
    return pieces.digest(_table(spark, folder, "documents"), pieces.PieceVocabulary())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words and more
    that an earlier document has."""
    return substrings.digest(_table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals the documents into shards of equal counts in random order."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return search.top_matches(vectors, vectors.where("vec_id % 20 = 0"), 20, scale=64)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", simhash.hexadecimal(F.col("fingerprint")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  A quarter of the documents, chosen by
    the checksum of the id, is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: how much of each kind its pattern
    finds, a digest of these finds, and all finds as ``kind:start:end``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
