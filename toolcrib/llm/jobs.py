"""Job entry points. Each applies one operator to a whole table and returns a row-level report.

Reports contain checksums instead of texts and token ids, so two runs or two systems can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.llm import (
    byte_pairs,
    packing,
    quality_classifier,
    quotations,
    secret_scan,
    substring_dedup,
    top_k_search,
)
from toolcrib.llm.corpus import save
from toolcrib.llm.jaccard_join import cluster_near_duplicates
from toolcrib.llm.minhash import JaccardSettings
from toolcrib.llm.repetition import evaluate_repetition
from toolcrib.llm.token_store import read_token_store, write_token_store
from toolcrib.llm.tokenizing import vocabulary_path
from toolcrib.sources.files import HadoopFileSystem
from toolcrib.sources.publication import open_output
from toolcrib.sources.tables import Source, Tables

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, location: Source) -> DataFrame:
    """Read the ``documents`` table with its stored schema."""
    return Tables(spark, location).read_as_stored("documents")


def store_token_ids(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as compressed token ids, read the files back, and report each document's offset.

    ``tokenizer`` is the path to a ``tokenizers`` library file, by default the byte-level one in ``$TOKENIZER_DIR``.
    """
    store = open_output(spark, output, "token-store")
    write_token_store(
        read_documents(spark, source),
        store,
        tokenizer or vocabulary_path(TOKENIZER_FILE),
        end_id,
    )
    return read_token_store(store).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "stored_bytes"
    )


def build_packing_report(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 0,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Return the packed sequence and offset of each piece of ``docs``, with a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer or vocabulary_path(TOKENIZER_FILE), end_id, capacity
    )
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def pack_sequences(
    spark: SparkSession,
    source: Source,
    tokenizer: str | None = None,
    end_id: int = 0,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Pack the documents into as few training sequences as possible, and report each piece's sequence and offset."""
    return build_packing_report(
        read_documents(spark, source), tokenizer, end_id, capacity
    )


def link_similar_documents(
    spark: SparkSession, source: Source, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count the documents that are similar to it."""
    return cluster_near_duplicates(
        read_documents(spark, source), JaccardSettings(shingle_words, threshold)
    )


def classify_quality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    threshold: float = 0.3,
    max_training_rows: int = quality_classifier.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a quality model on ``labels`` and score every document; ``predicted`` is 1 if ``score >= threshold``.

    A fifth of the documents are ``held_out`` from training. At most ``max_training_rows`` of the remaining labelled
    documents are used. The model is published to ``output`` as ``quality_model``.
    """
    texts = read_documents(spark, source).select("doc_id", "text")
    featurized = save(quality_classifier.with_features(texts), "features")
    held_out = F.coalesce(F.expr("crc32(string(doc_id)) % 5 = 0"), F.lit(False))
    labels = Tables(spark, source).read_as_stored("labels").filter(~held_out)
    model = quality_classifier.fit_quality_model(featurized, labels, max_training_rows)
    with open_output(spark, output, "quality-model").draft() as draft:
        HadoopFileSystem(spark).write_text(
            f"{draft.reserve('quality_model', 'model')}/model.json", model.to_json()
        )
    predicted = (F.col("score") >= threshold).cast("int")
    scored = quality_classifier.with_scores(featurized, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def search_nearest_vectors(
    spark: SparkSession, source: Source, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` exact nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = top_k_search.quantize_embeddings(
        Tables(spark, source).read_as_stored("embeddings")
    )
    return top_k_search.top_k_by_inner_product(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def scan_secrets(
    spark: SparkSession,
    source: Source,
    example_owners: int = secret_scan.EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Count and locate the credentials in each document, and report how many look live and how many are examples.

    ``spans`` lists all findings as ``kind:start:end``, and ``base_sha256`` is the hash of that list excluding
    findings based only on ownership.
    """
    docs = read_documents(spark, source)
    findings = secret_scan.find_secrets(docs, example_owners=example_owners)
    kind = F.col("kind")
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]

    def format_spans(condition: Column) -> Column:
        rank = F.array_position(
            F.lit([detector.kind for detector in secret_scan.DETECTORS]), kind
        )
        entry = F.struct(
            "start",
            rank.alias("rank"),
            F.concat_ws(":", kind, "start", "end").alias("label"),
        )
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, entry)))["label"], ","
        )

    per_document = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(findings, "doc_id", "left")
        .groupBy("doc_id")
    )
    return per_document.agg(
        *[F.count_if(kind == name).alias(f"n_{name}") for name in base_kinds],
        F.sha2(format_spans(kind.isin(base_kinds)), 256).alias("base_sha256"),
        format_spans(kind.isNotNull()).alias("spans"),
        F.count_if(F.col("verdict") == "live").alias("n_live"),
        F.count_if(F.col("verdict") == "example").alias("n_examples"),
    )


def byte_pair_round_trip(
    spark: SparkSession, source: Source, ranks: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, reporting hashes of the token ids and decoded bytes.

    ``ranks`` is the path to a rank file, by default the byte-level one in ``$TOKENIZER_DIR``.
    """
    ranks = ranks or vocabulary_path(RANKS_FILE)
    encoded = byte_pairs.encode(
        read_documents(spark, source).select("doc_id", "text"), ranks
    ).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
    )
    return (
        byte_pairs.decode(encoded, ranks)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def thread_conversations(
    spark: SparkSession, source: Source, part_turns: int = quotations.TURNS_PER_PART
) -> DataFrame:
    """Format the conversations as chat text, with quotes removed and each reply ordered after its parent."""
    return quotations.thread_messages(
        Tables(spark, source).read_as_stored("conversations"), part_turns
    )


def apply_quality_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Compute repetition metrics for each document and report whether it passes the quality rules."""
    return evaluate_repetition(
        read_documents(spark, source).select("doc_id", "text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("covered_fraction", "longest_fraction"),
    )


def remove_repeated_passages(
    spark: SparkSession, source: Source, min_length: int = substring_dedup.MIN_LENGTH
) -> DataFrame:
    """Remove long substrings that occur earlier in the corpus, and report removal statistics per document."""
    return substring_dedup.remove_repeats(
        read_documents(spark, source), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
