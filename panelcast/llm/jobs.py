"""Corpus processing jobs. Each applies one operator to a full table in the input directory.

The directory contains ``NAME.parquet`` for ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.filesystem import Location
from panelcast.llm.classifier import SubwordClassifier, SubwordModel
from panelcast.llm.columns import null_to_empty
from panelcast.llm.embedding_dedup import EmbeddingDedup
from panelcast.llm.html_templates import TemplateExtractor
from panelcast.llm.line_rules import LineRules
from panelcast.llm.packing import GeneticPacker, chunk_documents
from panelcast.llm.pseudonyms import pseudonymize
from panelcast.llm.sentence_pieces import SentencePieces
from panelcast.llm.simhash import find_near_duplicate_groups
from panelcast.llm.token_files import TokenFiles
from panelcast.llm.tokens import ID_BYTES, Encoding, vocabulary_path
from panelcast.runtime import resolve_output_dir

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_EOS_ID = 0
FILE_EOS_ID = 1

QUALITY_FOLDS = 5
MIN_QUALITY_SCORE = 0.3

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.panelcast.pseudonyms.secret"
_DEMO_KEY = "public key for trial runs"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the input directory."""
    return spark.read.parquet(
        (Location(spark, str(input_dir)) / f"{name}.parquet").path
    )


def word_encoding(end_id: int, tokenizer_dir: str | None = None) -> Encoding:
    """Load the tokenizer used by the packing and token file jobs."""
    return Encoding.load(vocabulary_path(WORD_VOCABULARY, tokenizer_dir), end_id)


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to the insecure demo key."""
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_CONF_KEY
        )
    return key or _DEMO_KEY


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % QUALITY_FOLDS == 0


def train_quality_model(spark: SparkSession, input_dir: str) -> SubwordModel:
    """Train the quality classifier, holding out the labels for one fifth of the document ids."""
    train_labels = read_table(spark, input_dir, "labels").filter(~_is_holdout())
    return SubwordClassifier().fit(
        read_table(spark, input_dir, "documents"),
        train_labels.select("doc_id", F.col("quality").alias("label")),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1 and flag those held out from training.

    Documents with a null id cannot have a label, so they count as held out.
    """
    docs = read_table(spark, input_dir, "documents")
    score = F.col("probabilities")[1]
    return (
        train_quality_model(spark, input_dir)
        .with_probabilities(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            F.coalesce(_is_holdout(), F.lit(True)).alias("held_out"),
            score.alias("score"),
            (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        )
    )


def line_rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document on its text statistics and its share of per-source boilerplate."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "source", "text")
    return LineRules().apply(docs).drop("source", "text")


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's SimHash and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, input_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace PII in each document with format-preserving pseudonyms."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(docs, pseudonym_key(spark))
    return pseudonymized.withColumn("n_replaced", F.size("pii_kinds").cast("bigint"))


def packing_plan(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Checksum each document chunk and assign it to a 2048-token sequence."""
    docs = read_table(spark, input_dir, "documents")
    chunks = chunk_documents(docs, word_encoding(PACKING_EOS_ID, tokenizer_dir))
    checksummed = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return GeneticPacker().pack(checksummed)


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group each label's embeddings by cosine similarity >= 0.93 and keep one per group."""
    return EmbeddingDedup().groups(read_table(spark, input_dir, "embeddings"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return TemplateExtractor().extract(pages).select("page_id", "url", "text", n_chars)


def sentence_piece_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether decoding restores the text."""
    model = SentencePieces.load(vocabulary_path(PIECE_MODEL, tokenizer_dir))
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return model.decode(model.encode(docs)).select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        (F.col("decoded") == null_to_empty()).alias("round_trip"),
    )


def token_file_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to seekable token files, then read back and summarize each document."""
    files = TokenFiles(resolve_output_dir(spark, output_dir) / "tokens")
    docs = read_table(spark, input_dir, "documents")
    files.write(docs, word_encoding(FILE_EOS_ID, tokenizer_dir))
    return files.read().select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
