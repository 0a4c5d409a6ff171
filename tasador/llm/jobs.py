"""Jobs that apply each operator to the tables of a folder.

Every job takes ``(spark, folder)``, reads ``documents``, ``labels`` or ``pages`` in full and
returns its whole result.  Tokenizer files are found in the folder that ``TOKENIZER_DIR``
names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.class_model import score_texts
from tasador.llm.cost_packing import pack_by_cost
from tasador.llm.language_spans import fit_languages, in_a_language, label_languages
from tasador.llm.license_scan import scan_licenses
from tasador.llm.mixture_shards import interleave_sources
from tasador.llm.ngram_join import similar_documents
from tasador.llm.soft_mixing import mix_to_targets
from tasador.llm.storage import new_folder, written
from tasador.llm.streaming_dedup import find_copies
from tasador.llm.target_quality import fit_ratios, judge_quality
from tasador.llm.token_alignment import align_tokens
from tasador.llm.token_planes import read_token_planes, write_token_planes
from tasador.llm.url_classifier import fit_url_classifier, judge_urls, labelled_urls
from tasador.sources.tables import read_table

# Lowest mean log ratio of a text that is kept.
LEAST_QUALITY = -0.25
# Shares of all tokens that the domains of the label table get in a mixture.
DOMAIN_TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
# Domains that may get less: a clean corpus is taken whole.
UNWANTED = ("poor", "toxic")
SHARDS = 8


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token planes, read the files back and describe each document."""
    out = new_folder(spark, "tokens")
    write_token_planes(read_table(spark, folder, "documents"), out,
                       tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_planes(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 4,096 tokens of balanced cost."""
    pieces = pack_by_cost(read_table(spark, folder, "documents"),
                          tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to shards of equal row counts that all have the same mixture."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave_sources(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a 5-word n-gram similarity of 75 % or more."""
    return similar_documents(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether it reads like the trusted ones."""
    docs = read_table(spark, folder, "documents")
    trusted = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return judge_quality(docs, fit_ratios(docs, trusted), LEAST_QUALITY)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the trained classifier."""
    return judge_urls(read_table(spark, folder, "pages"), fit_url_classifier(labelled_urls(spark)))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document and how much they restrict its use."""
    return scan_licenses(read_table(spark, folder, "documents"))


def held_out() -> Column:
    """Whether a document is left out of training the language model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"),
                                               "lang_pred", "score")


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays of each."""
    return find_copies(read_table(spark, folder, "documents"))


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``domain`` (good, poor or toxic) of the labelled documents."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(
        F.col("quality") == 1, "good")
    return read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of each document with which unwanted domains keep to their shares."""
    return mix_to_targets(read_table(spark, folder, "documents"), labelled_domains(spark, folder),
                          DOMAIN_TARGETS, limited=UNWANTED)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece vocabulary match in each document."""
    return align_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                        tokenizer_file("piece_bpe_32k.model"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document, learned from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0,
                          F.lit(False))
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def _kept(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Documents whose doc_id is among ``keys``."""
    keys = keys.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["kept_id"]), "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return in_a_language(docs, fit_languages(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one of rows that are repeated."""
    kept = _kept(docs, find_copies(docs).where("kept"))
    again = written(docs.groupBy("doc_id").count().where("count > 1"), "repeated")
    if again.isEmpty():
        return kept
    once = kept.join(again.select(F.col("doc_id").alias("again")),
                     F.col("doc_id").eqNullSafe(F.col("again")), "left_anti")
    return once.union(_kept(kept, again).dropDuplicates(["doc_id", "text"]))


def keep_one_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return _kept(docs, similar_documents(docs).where("doc_id <=> component_id"))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out unwanted domains that exceed their shares."""
    rates = mix_to_targets(docs, labelled_domains(spark, folder), DOMAIN_TARGETS, limited=UNWANTED)
    return _kept(docs, rates.where("copies > 0"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed sequences with their token ids."""
    return pack_by_cost(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
