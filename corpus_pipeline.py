"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns and keep ``n_chars`` in sync with the text. Empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.line_rules import LineRules
from panelcast.llm.packing import GeneticPacker, chunk_documents
from panelcast.llm.pseudonyms import key_fingerprint, pseudonymize
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.runtime import resolve_output_dir
from panelcast.sources.inputs import get_input_versions
from panelcast.sources.tables import DerivedTable

_log = logging.getLogger(__name__)


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``; nest the rest in a struct to avoid name collisions."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    return docs.select("text", *required_cols, passthrough.alias("document"))


def _restore_document_columns(df: DataFrame) -> DataFrame:
    """Unpack the passthrough columns with the current ``text``; update ``n_chars`` if present."""
    docs = df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    )
    docs = docs.select("document.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Keep all if there are no labels."""
    scored_df = jobs.train_quality_model(spark, sf_dir).with_probabilities(
        _pack_passthrough_columns(docs)
    )
    return _restore_document_columns(
        scored_df.filter(F.col("probabilities")[1] >= jobs.MIN_QUALITY_SCORE)
    )


def apply_line_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and drop null, short, repetitive and boilerplate-heavy documents."""
    return _restore_document_columns(
        LineRules().apply(_pack_passthrough_columns(docs, "source")).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped."""
    return _restore_document_columns(
        pseudonymize(_pack_passthrough_columns(docs), jobs.pseudonym_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and packed position."""
    chunks_df = chunk_documents(docs, jobs.word_encoding(jobs.PACKING_EOS_ID))
    packed_df = GeneticPacker().pack(
        chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_high_quality),
    ("quality_rules", apply_line_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    If ``output_dir`` is set, stage outputs are retained there. A rerun resumes from the first stage
    that is incomplete or was built from different input files or a different pseudonymization key.
    Tables written before the ``pii`` stage contain plaintext PII.
    """
    output_root = resolve_output_dir(spark, output_dir)
    lineage = get_input_versions(spark, sf_dir, ["documents", "labels"])
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        lineage[f"stage {stage_number}"] = name
        if stage is replace_personal_data:
            lineage["key"] = key_fingerprint(jobs.pseudonym_key(spark))
        table = DerivedTable(output_root / name)
        if not table.is_made_from(lineage):
            table.replace(stage(spark, docs, sf_dir), lineage)
        docs = table.read()
        _log.info("The stage %s has left %d rows.", name, docs.count())
    return docs
