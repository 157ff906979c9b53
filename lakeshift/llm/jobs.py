"""Jobs that run each corpus operator on a data directory and return a compact row per input row.

The directory contains ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha1, sha2, when

from lakeshift.llm import bpe, decontamination, language, quality, toxicity, url_filter
from lakeshift.llm.bpe_model import BpeModel
from lakeshift.llm.exact_dedup import find_exact_duplicate_groups
from lakeshift.llm.jaccard_join import jaccard_components
from lakeshift.llm.line_dedup import remove_duplicate_blocks
from lakeshift.llm.near_dedup import cluster_near_duplicates
from lakeshift.llm.prefix_trie import build_trie, with_end_digests
from lakeshift.llm.token_alignment import align_tokenizers
from lakeshift.llm.token_links import TokenizerPair, read_tokenizers
from lakeshift.llm.warc import write_archive
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.workspace import Output

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# (host, path, verdict)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a Parquet table, or all columns if none are given."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*(columns or "*"))


def load_tokenizer(path: str | None = None) -> BpeModel:
    """Load the tokenizer at ``path``, or the default one from $TOKENIZER_DIR."""
    return BpeModel(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def load_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the two tokenizers to align from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(tokenizer_dir, name) for name in ALIGNED_TOKENIZER_FILES)
    return read_tokenizers(*paths)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership. A null doc_id gives null: neither trained on nor marked held out."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _held_out_flag(in_fold: Column) -> Column:
    return coalesce(in_fold, lit(False)).alias("held_out")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the best match."""
    items = read_table(spark, data_dir, "benchmark", "item_id", "text")
    return decontamination.mark_contaminated(_read_texts(spark, data_dir), items).drop(
        "text"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in an earlier one."""
    return remove_duplicate_blocks(_read_texts(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    texts = repartition_if_small(_read_texts(spark, data_dir))
    return bpe.encode_and_decode(texts, load_tokenizer(tokenizer_path)).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    in_fold = _in_fold(2, 4)
    model = language.fit_language_model(docs.filter(~in_fold))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", _held_out_flag(in_fold), "lang_pred", "score", "languages"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, data_dir)
    in_fold = _in_fold(0, 5)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out_flag(in_fold), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and flag the one to keep."""
    return find_exact_duplicate_groups(_read_texts(spark, data_dir))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read them back via the index and summarize each record."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    archive = write_archive(pages, Output(spark, "web_archive", output_dir).folder)
    return archive.read_pages(pages).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = _read_texts(spark, data_dir)
    in_fold = _in_fold(2, 4)
    model = quality.train_quality(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold)
    )
    return quality.score_quality(docs, model).select(
        "doc_id",
        _held_out_flag(in_fold),
        "score",
        "predicted",
        "n_passages",
        "key_passage",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched URLs are allowed."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    verdicts = url_filter.apply_url_rules(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' tokens in each document and report how common the aligned pairs are."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    tokenizer_pair = load_tokenizer_pair(tokenizer_dir)
    alignment = align_tokenizers(
        _read_texts(spark, data_dir), tokenizer_pair, keep_groups_as=hash_groups
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the savings from sharing it and its subtree."""
    return describe_trie(read_table(spark, data_dir, "conversations"))


def describe_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return :func:`conversation_trie` rows for ``turns`` and any conversations without turns."""
    return with_end_digests(build_trie(turns, conv_ids)).drop(
        "node", "entered_at", "left_at"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard similarity of 3-word shingles."""
    return jaccard_components(_read_texts(spark, data_dir))
