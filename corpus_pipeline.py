"""Pipeline that cleans raw documents and converts them to token ids for training.

Toxic documents, near duplicates and benchmark leaks are removed, in that order; credentials are
redacted; and the remaining documents are tokenised. Each stage takes the Spark session, the output
of the previous stage, and the input directory containing the labels and benchmark tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct, when

from mortise.llm.bpe import encode_texts
from mortise.llm.decontamination import drop_contaminated
from mortise.llm.jaccard import drop_near_duplicates
from mortise.llm.jobs import learn_toxicity
from mortise.llm.secret_scan import redact_secrets, train_secret_tagger
from mortise.llm.tables import fingerprint, read_table
from mortise.llm.toxicity import drop_toxic
from mortise.sources.scratch import scratch_folder, scratch_scope
from mortise.sources.store import Store

PLACEHOLDER = "[SECRET]"

# Keep the cache small: the similarity join has already filled the executor heaps by tokenisation.
_CACHE_BYTES = 12 * 2**20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Nothing is dropped if there are no labels. A text of any length is scored by its most toxic
    passage. Null and empty texts are kept, duplicate rows get the same result, and all columns
    pass through.
    """
    return drop_toxic(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near duplicates.

    Documents are linked at 80% Jaccard similarity over five-word shingles of the full text. Rows
    with no words or no id are never treated as duplicates. Rows sharing an id are kept or dropped
    together, and all columns pass through.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, verbatim or with substituted values.

    Rows with no text or no id are kept. Rows sharing an id are kept or dropped together, and all
    columns pass through.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the full text with a placeholder and update ``n_chars`` if present.

    All rows are kept, including duplicates and rows with null text, and all columns pass through.
    """
    redacted_df = redact_secrets(
        docs, train_secret_tagger(docs), placeholder=PLACEHOLDER
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    redacted_length = when(col("text").contains(PLACEHOLDER), length("text"))
    redacted_length = redacted_length.cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text in full, replacing it with ``n_tokens``, ``ids`` and ``lossless``.

    ``lossless`` is true if the ids decode to the original text. Null text is treated as empty, and
    all rows are kept, including duplicates. Other columns pass through unless they share a name
    with one of the three output columns.
    """
    passthrough_cols = [
        col(f"`{name}`")
        for name in docs.drop("text", "n_tokens", "ids", "lossless").columns
    ]
    digest = sha2(coalesce("text", lit("")), 256).alias("digest")
    texts_df = docs.select(struct(*passthrough_cols).alias("others"), "text", digest)
    encoded_df = encode_texts(texts_df, decode_again=True, cache_bytes=_CACHE_BYTES)
    return encoded_df.selectExpr(
        "others.*", "n_tokens", "ids", "sha2(decoded, 256) = digest AS lossless"
    )


CLEANING_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is checkpointed as Parquet under the stage name and read by the next stage.
    A rerun on the same input resumes after the last completed stage. Without ``output_dir``, the
    outputs are temporary and last until the application ends.
    """
    store = Store(spark, output_dir or scratch_folder(spark))
    docs = read_table(spark, sf_dir, "documents")
    input_fingerprint = fingerprint(spark, sf_dir, "documents", "labels", "benchmark")
    for name, stage in CLEANING_STAGES:
        if not store.is_stamped(name, input_fingerprint):
            with scratch_scope(spark):
                store.write(name, stage(spark, docs, sf_dir))
            store.stamp(name, input_fingerprint)
        docs = store.read(name)
    return docs
