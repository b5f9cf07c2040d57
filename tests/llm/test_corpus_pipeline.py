"""The whole pipeline over a small made-up corpus with known faults."""

import random

import corpus_pipeline

INSULTS = ["blargh", "zorgle", "frimp", "quonk"]  # made up for the test


def test_each_stage_removes_its_own_fault(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    toxic = lambda n: " ".join(rng.sample(INSULTS, 3) + text(n).split())
    rows = [(i, toxic(60) if i % 4 == 0 else text(60)) for i in range(600)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(600)]
    passage, item = text(60), text(30)
    rows += [(1000, toxic(80)), (1001, rows[1][1] + " more"), (1002, f"{text(50)} {passage} {text(9)}"),
             (1003, f"{text(50)} {passage} {text(9)}"),
             (1005, f"{text(40)}\n\n\t{text(9)}\n{passage}\n    {text(9)}\n"), (1004, f"{text(70)} {item}"), (999, item), (1006, None), (1007, "")]
    documents = [(i, t, "en", "s", len(t or "")) for i, t in rows]
    folder = str(tmp_path)
    for name, data, schema in (
            ("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    final = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i, _, is_toxic in labels if not is_toxic}
    assert set(final) == clean | {1002, 1003, 1004, 1005, 1006, 1007}
    texts = dict(rows)
    assert all(final[i] == texts[i] for i in clean | {1002})
    assert final[1003] == texts[1003].replace(f"{passage} ", "")
    assert final[1005] == texts[1005].replace(f"{passage}\n", "")
    assert final[1004] == texts[1004].replace(f" {item}", "")
