"""Predefined queries over a corpus folder, with DuckDB equivalents where SQL can express them.

The folder contains documents.parquet (doc_id, text, source), labels.parquet (doc_id, quality) and
conversations.parquet (conv_id, turn, role, text). Tokenizers are read from TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.byte_cnn import ByteConvNet
from loanlens.llm.chat import format_conversations
from loanlens.llm.de_bruijn import remove_repeated_spans
from loanlens.llm.jaccard_join import near_duplicate_groups
from loanlens.llm.lm_scoring import score_documents
from loanlens.llm.packing import pack_documents
from loanlens.llm.piece_coding import encode_and_decode
from loanlens.llm.quality_classifier import classify_quality, train_quality_classifier
from loanlens.llm.quality_rules import apply_quality_rules
from loanlens.llm.token_counts import count_tokens
from loanlens.llm.vocabulary import tokenizer_file

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
N_FOLDS = 5
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of doc_id assigns a row to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, boilerplate counts and quality flags."""
    return apply_quality_rules(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


QUALITY_RULE_VERDICTS_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS r, doc_id, source, coalesce(text, '') AS body,
           {_WORDS_SQL.format("text")} AS words
    FROM documents
), lines AS (
    SELECT r, source, md5(body) AS version, line, len({_WORDS_SQL.format("line")}) AS n_words,
           regexp_replace(regexp_replace(lower(line), '[[:punct:][:space:]]', '', 'g'),
                          '[0-9]', '0', 'g') AS normal
    FROM (SELECT r, source, body, unnest(string_split(body, chr(10))) AS line FROM docs)
), judged AS (
    SELECT *, normal <> '' AND count(DISTINCT version) OVER (PARTITION BY source, normal)
              > greatest(5, count(DISTINCT version) OVER (PARTITION BY source) / 100) AS removed
    FROM lines
), by_lines AS (
    SELECT r, count(*) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup,
           count(*) FILTER (removed) AS n_removed_lines,
           coalesce(sum(n_words) FILTER (removed), 0)::BIGINT AS n_removed_words
    FROM judged GROUP BY r
), triples AS (
    SELECT r, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM (SELECT r, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs)
    WINDOW w AS (PARTITION BY r ORDER BY i)
), repeats AS (
    SELECT r, count(DISTINCT i + step) AS n
    FROM (SELECT r, i FROM triples WHERE triple IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY r, triple) > 1), range(3) AS steps(step)
    GROUP BY r
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       n_dup AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words AS kept,
       n_removed_lines, n_removed_words
FROM docs JOIN by_lines USING (r) LEFT JOIN repeats USING (r)
"""


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its SentencePiece ids and decoded text."""
    model_file = tokenizer_file(PIECE_MODEL)
    return encode_and_decode(read_corpus_table(spark, folder), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as training text, dropping any that are a prefix of another."""
    return format_conversations(read_corpus_table(spark, folder, "conversations"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under language models trained on four of the five folds."""
    docs = read_corpus_table(spark, folder)
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    return score_documents(
        docs, tokenizer_file(PIECE_MODEL), is_training=~held_out
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    single_spaced = F.regexp_replace("clean_text", r"\s{2,}|[\t-\r]", " ")
    return remove_repeated_spans(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS r, doc_id, {_WORDS_SQL.format("text")} AS words FROM documents
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS span
    FROM (SELECT r, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs)
    WINDOW ahead AS (PARTITION BY r ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT r, i, word,
           (span IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY span)) IS TRUE AS repeats
    FROM windows
), kept AS (
    SELECT r, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS text
    FROM (FROM judged
          QUALIFY NOT bool_or(repeats) OVER (PARTITION BY r ORDER BY i ROWS 12 PRECEDING))
    GROUP BY r
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (r)
"""


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens, treating the SentencePiece vocabulary as a unigram model."""
    token_counts = count_tokens(
        read_corpus_table(spark, folder), tokenizer_file(PIECE_MODEL)
    )
    return token_counts.select("doc_id", "n_tokens", "path_score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its ids."""
    chunks = pack_for_training(read_corpus_table(spark, folder))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences using the word tokenizer."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), PACKING_END_ID)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, prediction and whether it was held out of training."""
    scored = classify_quality(
        read_corpus_table(spark, folder), fit_quality_network(spark, folder)
    )
    held_out = in_fold(CLASSIFIER_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def fit_quality_network(spark: SparkSession, folder: str) -> ByteConvNet:
    """Train the classifier on the folder's labelled documents, excluding the test fold."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(CLASSIFIER_TEST_FOLD)
    )
    return train_quality_classifier(read_corpus_table(spark, folder), labels)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component id."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder))
    return groups.select("doc_id", "n_shingles", "component_id")


_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS r, doc_id, {_WORDS_SQL.format(_LOWER_SQL)} AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT r, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT r, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs)
    WINDOW ahead AS (PARTITION BY r ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY i = 1 OR count(*) OVER ahead = 5
), sizes AS (
    SELECT r, count(*) AS n FROM shingles GROUP BY r
), links AS MATERIALIZED (
    SELECT a.r AS a, b.r AS b
    FROM (FROM shingles JOIN sizes USING (r)) AS a
    JOIN (FROM shingles JOIN sizes USING (r)) AS b USING (shingle)
    GROUP BY a.r, b.r, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached(r, doc_id) AS (
    SELECT r, doc_id FROM docs UNION SELECT b, doc_id FROM reached JOIN links ON r = a
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id
FROM docs LEFT JOIN sizes USING (r)
JOIN (SELECT r, min(doc_id) AS component_id FROM reached GROUP BY r) USING (r)
"""
