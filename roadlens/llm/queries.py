"""Jobs over the document and page tables; each takes the session and the folder of the tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import decontaminate, extract, infill, language, near, packing, phrases, repeats, shards, topk, toxicity, url_rules, warc
from roadlens.session import shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate(F.zip_with("hit_starts", "hit_ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda n, x: n + x)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_starts") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and the number of characters in it."""
    pages = _table(spark, data_dir, "pages")
    found = extract.extract_text(pages.select("page_id", "url", "html"), extract.learn(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def _part(key: str, parts: int) -> Column:
    """Which of ``parts`` equal shares a row falls into by its key."""
    return F.crc32(F.col(key).cast("string")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that it is toxic, learned without the fifth of documents marked held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, _table(spark, data_dir, "labels").where(_part("doc_id", 5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(_part("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language, learned without the third of documents marked held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.where(_part("doc_id", 3) != 1))
    named = language.name_language(docs.select("doc_id", "text"), model)
    return named.select("doc_id", F.coalesce(_part("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and list what each record holds."""
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    archives = warc.write_archives(_table(spark, data_dir, "pages"), folder, key="page_id", payload="html")
    records = warc.read_archives(archives)
    return records.select(
        F.col("record_key").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to")
    )


#: Sites and sections with a known verdict.
URL_RULES = (
    url_rules.PrefixRule("org", "/", "allow"),
    url_rules.PrefixRule("example.org", "/es/", "block"),
    url_rules.PrefixRule("example.org", "/en/1", "block"),
    url_rules.PrefixRule("com", "/fr/", "allow"),
    url_rules.PrefixRule("com", "/de/", "block"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: whether its URL may be used, by the given rules or by rules mined from the URLs that these decide."""
    judged = url_rules.judge(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words are left out because an earlier document has them, and a digest of the rest."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per piece of a document: the training sequence that it goes into, and where.

    ``tokenizer`` is the path of a byte-level vocabulary; by default the one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_documents(_table(spark, data_dir, "documents"), packing.read_vocabulary(path), with_ids=False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding: the five others with the highest inner product, in steps of 1/256."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(usable).select("vec_id", F.transform(value, lambda x: F.floor(x * 256)).alias("vector"))
    return topk.top_rows(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its set of five-word shingles, and the group of near duplicates it belongs to."""
    return near.link_near(_table(spark, data_dir, "documents"))


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how it is rearranged for fill-in-the-middle training, with digests of the new text and of the text restored from it."""
    moved = infill.fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = infill.restore(F.col("infill"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(f"{name}_sha256") for name, c in (("output", F.col("infill")), ("restored", restored))]
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: the 2000 pairs and triples of words that belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


#: Storage shards that the documents are spread over.
SHARDS = 40


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its shard and place there, and the shard that it would be in if there were one more."""
    text, tree, key = F.coalesce("text", F.lit("")), shards.regular_tree(SHARDS), F.col("doc_id")
    rows = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shards.shard_of(key, tree).alias("shard"),
        shards.shard_of(key, shards.grow(tree, SHARDS)).alias("grown_shard"),
    )
    return shards.number_within(rows, "shard").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
