"""The stages of the corpus pipeline, one after the other, on made-up documents and credentials."""

import os
import random

import pytest

from tessella.session import cut_lineage

corpus_pipeline = pytest.importorskip("corpus_pipeline")
WORDS = "river stone market window letter garden winter summer bridge candle morning evening story number village".split()
INSULTS = "idiot moron scum trash".split()


@pytest.fixture(scope="module")
def tables(spark, scratch_dir):
    rng = random.Random(12)
    prose = lambda n, extra=(): " ".join(rng.choice(WORDS + list(extra) * 4) + str(rng.randrange(30)) * (rng.random() < 0.5) for _ in range(n))
    clean = [(i, prose(80)) for i in range(60)]
    toxic = [(100 + i, prose(80, INSULTS)) for i in range(40)]
    item = prose(30)
    extra = [(200, clean[3][1] + " more"), (201, f"{prose(40)} {item} {prose(40)}"), (202, f"{prose(20)} password: hunter2222 {prose(20)}"), (203, None), (204, ""), (None, prose(50))]
    root = os.path.join(scratch_dir, "pipeline-tables")
    write = lambda rows, ddl, name: spark.createDataFrame(rows, ddl).write.parquet(f"{root}/{name}.parquet")
    write([(i, t, "en", "src", len(t or "")) for i, t in clean + toxic + extra], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, 1, int(i >= 100)) for i, _ in clean + toxic], "doc_id long, quality int, toxic int", "labels")
    write([("item", item), (None, None)], "item_id string, text string", "benchmark")
    return root


def test_each_stage_takes_what_it_should_and_no_more(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, tables))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "encoding":
            assert docs.columns == columns
        if name == "secrets":
            texts = {r.doc_id: r.text for r in docs.collect()}
            assert "hunter2222" not in texts[202] and "[secret]" in texts[202] and texts[203] is None and texts[204] == ""
            assert all(r.n_chars == len(r.text) for r in docs.where("text is not null").collect())
    clean = set(range(60)) | {None, 202, 203, 204}
    assert kept["toxicity"] == clean | {200, 201}
    assert kept["near_duplicates"] == clean | {201}
    assert kept["decontamination"] == kept["secrets"] == kept["encoding"] == clean


def test_stages_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, tables))
        assert docs.count() == 0


def test_split_by_keys_is_exact_on_the_sure_side(spark):
    from tessella.llm.text import split_by_keys

    rows = spark.range(5000).selectExpr("if(id = 7, null, id) AS id", "id AS _bits")
    for wanted in ([3, 4999, None], [], list(range(0, 5000, 2))):
        keys = spark.createDataFrame([(w,) for w in wanted], "k long")
        maybe, sure = split_by_keys(rows, rows["id"], keys)
        assert maybe.columns == sure.columns == rows.columns
        maybe, sure = ([r.id for r in part.collect()] for part in (maybe, sure))
        held = set(wanted)
        assert len(maybe) + len(sure) == 5000
        assert not held & set(sure) and len(maybe) < len(held) + 50
