"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last return documents with
the same columns as they got; the last returns the pieces of packed sequences.
"""

from pyspark.sql import functions as F

from candlekit.llm import jaccard_join, language_id, packing, secret_scan, toxicity
from candlekit.llm.batches import working_folder
from candlekit.llm.queries import vocabulary


def numbered(docs):
    """The documents with columns c0, c1, ... that no result can clash with, the text's new name, and the columns that bring back the old names."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    back = [F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True)]
    return docs.toDF(*names), names[docs.columns.index("text")], back


def known_language(spark, docs, sf_dir):
    """Keep texts in a language; a missing language is filled in. Texts that are null or have no letter go."""
    rows, text, back = numbered(docs)
    found = language_id.identify(rows, language_id.train(docs.select("text", "lang")), text)
    lang = docs.columns.index("lang")
    back[lang] = F.coalesce(f"c{lang}", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(*back)


def civil(spark, docs, sf_dir):
    """Drop toxic texts, as learned from the labelled documents."""
    lexicon = toxicity.learn_from_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows, text, back = numbered(docs)
    return toxicity.score(rows, lexicon, text).where("predicted = 0").select(*back)


def distinct(spark, docs, sf_dir):
    """Keep one document of each class of near duplicates, the one with the smallest id.

    Of repeated rows one stays. Documents without an id can't be told apart by it, so they all stay.
    """
    classes = jaccard_join.near_duplicates(docs)
    first = classes.where("doc_id = class_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi")
    if not first.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def without_secrets(spark, docs, sf_dir):
    """Put a mark in place of every secret; all documents stay."""
    findings = secret_scan.rule_labelled(secret_scan.find_candidates(docs))
    clean = secret_scan.redact(docs, secret_scan.train(findings))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark, docs, sf_dir):
    """Tokenize documents and pack them into sequences."""
    return packing.pack(packing.cut(docs, vocabulary("byte_bpe_50k.json")), docs.count())


STAGES = [
    ("language", known_language),
    ("toxicity", civil),
    ("near duplicates", distinct),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark, sf_dir):
    """Apply all stages to the documents of a folder; each result is written to shared storage and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), working_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
