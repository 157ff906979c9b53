"""Pipeline that turns raw documents into token sequences for training.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
checkpointed to shared storage and read back, so no stage recomputes an earlier one. All stages but
the last preserve their input columns, regardless of column names. Every stage processes the full
text without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from lakeshift.filesystem import ScratchDirectory
from lakeshift.llm import bpe, decontamination, language, line_dedup, near_dedup
from lakeshift.llm.jobs import load_tokenizer, read_table
from lakeshift.llm.tasks import limit_arrow_batch_size
from lakeshift.operators.sizing import repartition_if_small
from lakeshift.workspace import own_session, get_checkpoint_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on ``lang`` and drop texts with no letters or no dominant language.

    This also drops null and empty texts. Rows with a null ``lang`` are scored like any other.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text blocks that appear in an earlier document, and drop documents left empty.

    Null and empty texts pass through unchanged, and duplicate rows are treated identically.
    """
    return line_dedup.deduplicate_text_blocks(docs, length_column="n_chars")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster, matching on edited or original text.

    Null and empty texts form one cluster. Duplicate rows are reduced to one, and null ids sort last.
    """
    if (original_docs := _read_original_documents(spark, sf_dir)) is None:
        return near_dedup.drop_near_duplicates(docs)
    return near_dedup.drop_near_duplicates_after_edits(docs, original_docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, or what remains of one after line dedup.

    Null and empty texts count as uncontaminated. Duplicate rows are kept or dropped together.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark", "item_id", "text")
    if (original_docs := _read_original_documents(spark, sf_dir)) is None:
        return decontamination.drop_contaminated(docs, benchmark_df)
    return decontamination.drop_contaminated_after_edits(
        docs, original_docs, benchmark_df
    )


def _read_original_documents(spark: SparkSession, sf_dir: str) -> DataFrame | None:
    """Read the ``documents`` table from the data directory, or return None if it doesn't exist.

    Line dedup fragments near-duplicates and benchmark items, so later stages need the originals.
    """
    try:
        return read_table(spark, sf_dir, "documents", "doc_id", "text")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into (doc_id, n_tokens, token_ids, decoded_sha256).

    ``decoded_sha256`` is the hash of the decoded tokens. Each input row produces one output row,
    and null or empty texts have no tokens.
    """
    text_df = repartition_if_small(docs.select("doc_id", "text"))
    return bpe.encode_and_decode(text_df, load_tokenizer()).select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_copied_lines),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory.

    A stage's intermediate tables and the previous checkpoint are deleted once its output is written.
    """
    limit_arrow_batch_size(spark)
    input_path = f"{sf_dir}/documents.parquet"
    previous_dir = None
    for name, stage in STAGES:
        output_dir = ScratchDirectory(spark, get_checkpoint_dir(spark), name)
        with own_session(spark) as session:
            stage(session, session.read.parquet(input_path), sf_dir).write.parquet(
                output_dir.path
            )
        if previous_dir:
            previous_dir.remove()
        input_path = output_dir.path
        previous_dir = output_dir
    return spark.read.parquet(input_path)
