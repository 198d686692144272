"""The text operators over the tables of a folder.

Each function takes a session and the folder, reads whole tables and returns its full result.
Vocabulary files come from the folder that the environment variable TOKENIZER_DIR names.
"""

import os

from pyspark.sql import functions as F

from candlekit.llm import (
    collocations, jaccard_join, language_id, lexical_search, packing, piece_lattice, quality_rules, secret_scan, token_counts, toxicity,
    vector_search)


def vocabulary(name):
    """Path of a vocabulary file, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out():
    """Column: documents kept out of training, a quarter of them by a checksum of their id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def near_duplicates(spark, tables_dir):
    """Class of near duplicates of every document, and how many others it resembles."""
    return jaccard_join.near_duplicates(_documents(spark, tables_dir))


def toxicity_scores(spark, tables_dir):
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    lexicon = toxicity.learn_from_documents(docs.where(~held_out()), labels)
    return toxicity.score(docs.select("doc_id", held_out().alias("held_out"), "text"), lexicon).drop("text")


def nearest_vectors(spark, tables_dir):
    """The five vectors of greatest inner product for every fiftieth vector."""
    vectors = vector_search.whole_numbers(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return vector_search.search(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def languages(spark, tables_dir):
    """Language of every document, learned from those that are not held out."""
    docs = _documents(spark, tables_dir)
    model = language_id.train(docs.where(~held_out()).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def encoded_pieces(spark, tables_dir):
    """Piece ids of every document, and a checksum of the text that they decode to."""
    docs = _documents(spark, tables_dir)
    pieces = piece_lattice.piece_table(spark, vocabulary("piece_bpe_32k.model"))
    decoded = piece_lattice.decode(piece_lattice.encode(docs, pieces), pieces)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.sha2("text", 256).alias("text_sha256"))


def packed_sequences(spark, tables_dir):
    """Every document cut into pieces and packed into sequences of 2048 tokens."""
    docs = _documents(spark, tables_dir)
    return packing.pack(packing.cut(docs, vocabulary("byte_bpe_50k.json")), docs.count())


def document_tokens(spark, tables_dir):
    """Bytes and tokens of every document, and which have more than 4096 tokens."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model")).drop("text")


def found_secrets(spark, tables_dir):
    """Secrets in all documents: where they are and a checksum, without the secret itself."""
    found = secret_scan.find_candidates(_documents(spark, tables_dir))
    return secret_scan.secrets(found, secret_scan.train(secret_scan.rule_labelled(found)))


def phrases(spark, tables_dir):
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, tables_dir))


def quality_verdicts(spark, tables_dir):
    """What the quality rules measure on every document, the bits of the rules it fails, and whether the newest policy keeps it."""
    ledger = quality_rules.ledger(_documents(spark, tables_dir).select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.POLICIES[1])).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES[quality_rules.NEWEST]).alias("kept"), "failed_rules")


def ranked_documents(spark, tables_dir):
    """The 20 documents that match each benchmark item's words best."""
    return lexical_search.search(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
