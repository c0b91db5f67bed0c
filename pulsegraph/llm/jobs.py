"""Corpus jobs ``job(spark, tables_dir)``: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegraph.llm import alignment, hosts, languages, mixing, packing, pages, quality, repeats, scoring, search, simhash, whitening
from pulsegraph.llm.hosts import Rule

#: Which parts of the web the corpus takes pages from.
PAGE_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"), vocabulary())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    cut = repeats.cut_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document, whether it fails the basic rules, and whether it is kept."""
    judged = quality.judged(_table(spark, tables_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), "failed"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mix = mixing.mix(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return scoring.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return languages.identify(docs, ~held_out).withColumn("held_out", held_out)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every vector whose id is divisible by 20."""
    return search.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight main components of all vectors, one row for each component."""
    vectors = _table(spark, tables_dir, "embeddings")
    fit = whitening.fit_whitening(vectors)
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    rows = whitening.whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_tokens(_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every web page may be taken, by :data:`PAGE_RULES` and by what its host links to."""
    return hosts.judge_urls(_table(spark, tables_dir, "pages"), PAGE_RULES)
