"""One job per corpus operator, each over a whole table of a folder of Parquet tables.

Every job is a function (spark, tables_dir) with the operator's usual parameters. Jobs that
need a tokenizer take the folder of its files, by default the one that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlastat.llm import (exact_dedup, filter_audit, hard_negatives, language_mix, main_text, mixing, packing,
                           prefix_counts, quality_rules, sharding, simhash, suffix_tree, token_store)
from parlastat.llm.rows import WORD_PATTERN
from parlastat.session import scratch_path
from parlastat.streaming.counters import table_stream

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the counts behind its quality verdict, and whether it is kept."""
    judged = _documents(spark, tables_dir).select("doc_id", quality_rules.verdict(F.col("text")).alias("v"))
    return judged.select("doc_id", "v.*").drop("clean_text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page the text of its article."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    texts = pages.select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the smallest id in its group of near-copies."""
    found = simhash.near_copies(_documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per piece of every document its place in the training sequences, with a checksum of its ids."""
    return pack_documents(_documents(spark, tables_dir), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    pieces = packing.cut_documents(docs, _tokenizer(tokenizers, WORD_TOKENIZER))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"])


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Writes the corpus as a token store (to ``out_dir`` or a scratch folder) and reads every document back."""
    path = out_dir or scratch_path(spark, "tokens")
    token_store.write_store(_documents(spark, tables_dir), path, _tokenizer(tokenizers, WORD_TOKENIZER))
    return token_store.read_store(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def shard_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its shard and slot in a uniform shuffle with equal numbers of rows per shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _documents(spark, tables_dir).select("doc_id", (F.length(text) + 1).cast("long").alias("size"),
                                                F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_to_shards(rows)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def text_scores(spark: SparkSession, tables_dir: str, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Per document its log-probability; one fold of the documents is held out from training."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))
    scores = suffix_tree.score_texts(_documents(spark, tables_dir), fold != held_out)
    return scores.withColumn("held_out", fold == held_out)


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the one that stays for its text, and the text's number of copies."""
    found = exact_dedup.exact_copies(_documents(spark, tables_dir))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document its bytes and tokens, whether it exceeds the context of 4096 tokens, and where to cut it then."""
    counted = prefix_counts.token_counts(_documents(spark, tables_dir), _tokenizer(tokenizers, PIECE_TOKENIZER))
    too_long = F.when(F.col("over_limit"), F.col("prefix_steps"))
    return counted.withColumn("chars_within_limit", prefix_counts.fitting_prefix(too_long, prefix_counts.LIMIT)).drop(
        "prefix_steps")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many of its words, repeats included, the mix of sources takes."""
    plan = mixing.mixing_plan(_documents(spark, tables_dir))
    return plan.withColumn("taken", F.col("size") * F.col("copies"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


#: What fails a text: too few words, too many repeated ones, too many capitals, signs of markup or code.
TEXT_FILTERS = {
    "A": lambda text: F.size(_words(text)) < 200,
    "B": lambda text: 100 * F.size(F.array_distinct(_words(text))) < 50 * F.size(_words(text)),
    "C": lambda text: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
    "D": lambda text: text.rlike("[#$%&*|]"),
}


def filter_order_effects(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Per source, order of five filters and step, the documents that the step removes; filter E removes copies.

    The files are taken in about ``batches`` micro-batches, each of which looks up its texts in the states of all before.
    """
    path = f"{tables_dir}/documents.parquet"
    files = len(spark.read.parquet(path).inputFiles())
    docs = table_stream(spark, path, max_files_per_trigger=-(-files // batches))
    counters = filter_audit.count_masks(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), TEXT_FILTERS,
                                        out_dir or scratch_path(spark, "filter-audit"))
    return filter_audit.order_effects(counters, "".join(TEXT_FILTERS) + "E")


def document_languages(spark: SparkSession, tables_dir: str, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Per document its main language and that language's share; one fold of the documents is held out from training."""
    docs = _documents(spark, tables_dir)
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))
    model = language_mix.learn_languages(docs.filter(fold != held_out))
    found = docs.select("doc_id", (fold == held_out).alias("held_out"),
                        language_mix.language_mix(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.mix")


def training_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, over vectors in steps of 1/256.

    Every seventh row has its label moved on by one of ten, which stands for noisy labels.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = rows.filter(finite).select("vec_id", label.alias("label"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives.mine_hard_negatives(whole, F.col("vec_id") % 50 == 0)
