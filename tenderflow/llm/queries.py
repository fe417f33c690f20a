"""Named corpus jobs: each applies one operator to a whole table and returns a digest of its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm import (
    alignment,
    bpe,
    hamming,
    language,
    licenses,
    minhash,
    mixing,
    phrases,
    quality,
    sharding,
    simhash,
    urls,
    warc,
)
from tenderflow.llm.common import read

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Weights dealt to the sources in turn.
WEIGHTS = [5, 2, 1]

# Hosts and paths whose verdict is known; the longest that fits a URL decides.
URL_RULES = [
    urls.Rule("com", "/", allow=True),
    urls.Rule("example.com", "/en/", allow=False),
    urls.Rule("www.example.com", "/en/", allow=True),
    urls.Rule("net", "/es/", allow=False),
    urls.Rule("net", "/fr/", allow=False),
]


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document: how many names, where, and which licenses."""
    found = licenses.scan(read(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(t.name) for t in licenses.PHRASES])
    base = F.filter("places", lambda p: F.array_contains(names, p["template"]))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return (found.withColumn("base", base)
            .select("doc.doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
                    labels("base").alias("base_labels"), labels("places").alias("labels"), "score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with half as many words again takes, by source weight."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mixture(docs, WEIGHTS).select("doc.doc_id", "size", "source_size", "target", "taken")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of equally many rows, copies of a text together."""
    found = sharding.shard(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails outright, and whether the rules keep it."""
    found = quality.quality_rules(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings whose sign codes are nearest to those of every fiftieth one."""
    codes = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest_codes(codes.filter("id % 50 = 0"), codes, k=10)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the token ids and the decoded text of every document."""
    found = bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), vocabulary())
    return found.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fourth of the labels is held out to measure accuracy."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    contents = language.dictionaries(docs.filter(~held_out).select("text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), contents)
    return found.select("doc.doc_id", "language", "score", "margin", "accepted").select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "margin", "accepted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold when read back: sizes, digests, and which page is a revisit of which."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    found = warc.read_pages(spark, warc.write_archives(pages))
    return found.select(F.col("id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                        F.col("type").alias("record_type"), "refers_to")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL: that of the listed rules, else of a model trained on labelled examples."""
    found = urls.judge(read(spark, folder, "pages").select("page_id", "url"), URL_RULES, urls.train(urls.examples(spark)))
    return found.select("doc.page_id", "host", "path", "rule", F.when(F.col("allow"), "allow").otherwise("block").alias("verdict"), "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents").select("doc_id", "text"), shingle=4, distance=4)
    return found.select("doc.doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which of each group to keep."""
    found = minhash.near_duplicates(read(spark, folder, "documents").select("doc_id", "text"), shingle=3, percent=85)
    return found.select("doc.doc_id", "n_shingles", "component_id", (F.col("doc.doc_id") == F.col("component_id")).alias("kept"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most beyond chance."""
    found = phrases.collocations(read(spark, folder, "documents").select("text", "lang"))
    return found.withColumnRenamed("language", "lang")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document."""
    found = alignment.align(read(spark, folder, "documents").select("doc_id", "text"), vocabulary(name=BYTE_VOCABULARY), vocabulary(name=PIECE_MODEL))
    return found.select("doc.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
