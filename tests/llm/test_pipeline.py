"""The whole corpus pipeline on documents that the test plants for each stage."""

import random

from corpus_pipeline import run

WORDS = [a + b for a in "bar cor den fil gar hol lim mon per ral sun tor".split() for b in "der ing low met nic ost rup set ton vel".split()]
GERMAN = "der die und von zu mit sich auf haus wald".split()
INSULTS = ["snarkwit", "blunderoaf", "muckbrain"]  # invented for the test
DOCUMENTS = "doc_id long, text string, lang string"


def prose(rng, n=70, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


def save(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_what_it_is_for(spark, scratch_dir):
    rng = random.Random(21)
    item = prose(rng, 30)
    texts, labels, planted = {}, [], {k: set() for k in ("clean", "bad", "toxic", "leak")}
    for i in range(600):
        kind = {0: "bad", 1: "toxic"}.get(i % 6, "clean")
        text = prose(rng, words=WORDS if i % 2 else WORDS + GERMAN)
        if kind == "bad":
            text = " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(60))
        if kind == "toxic":
            text = " ".join(w for word in text.split() for w in ([word, rng.choice(INSULTS)] if rng.random() < 0.1 else [word]))
            text += " " + " ".join(INSULTS)
        texts[i] = text
        planted[kind].add(i)
        labels.append((i, int(kind == "toxic"), int(kind != "bad")))
    clean = sorted(planted["clean"])
    copies = {i: 1000 + n for n, i in enumerate(clean[:20])}
    for n, (i, copy) in enumerate(copies.items()):
        texts[copy] = texts[i]
        texts[2000 + n] = f"{prose(rng)} {item} {prose(rng)}"
        planted["leak"].add(2000 + n)
    save(spark, scratch_dir, [(i, t, "en" if i % 2 else "de") for i, t in texts.items()], labels, [(1, item), (2, None)])

    kept = run(spark, scratch_dir)
    assert {"doc_id", "text", "lang", "rate"} <= set(kept.columns)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids))
    assert not planted["leak"] & set(ids)
    assert len(planted["bad"] & set(ids)) <= 2 and len(planted["toxic"] & set(ids)) <= 5
    # Of a text and its copy, one stays.
    assert all((i in ids) + (copy in ids) <= 1 for i, copy in copies.items())
    found = sum(i in ids or copies.get(i) in ids for i in clean)
    assert found >= 0.98 * len(clean)


def test_no_documents_and_no_labels(spark, scratch_dir):
    save(spark, f"{scratch_dir}/none", [], [], [])
    assert run(spark, f"{scratch_dir}/none").count() == 0
    save(spark, f"{scratch_dir}/plain", [(1, "some text", "en"), (2, None, None)], [], [])
    assert run(spark, f"{scratch_dir}/plain").count() == 2
