"""Round trips of token files and archives, and the laws of sharding and mixing."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcraft.llm.block_files import new_folder
from rowcraft.llm.elias_fano import EliasFano
from rowcraft.llm.mixture import leaf_budgets, mix_documents
from rowcraft.llm.sharding import rendezvous_shard, with_slots
from rowcraft.llm.token_files import read_token_files, write_token_files
from rowcraft.llm.warc import read_archives, write_archives
from tests.llm.rows import ODD_TEXTS, documents, no_documents, odd_documents, prose


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [2 ** 62], list(range(0, 9000, 7)), [0, 0, 1, 10 ** 12]])
def test_elias_fano_round_trip(values):
    coded = EliasFano.encode(np.array(values, dtype=np.uint64))
    assert coded.select(np.arange(len(values))).tolist() == values


def test_token_files_hold_the_tokenizers_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "  two  blanks ", "it's 3.5,\n\n\tno?! 日本語  x  y", prose(1, 500), "a.b , c ..", "\x1c \x1d a"]
    target = new_folder(spark, "test-tokens")
    write_token_files(documents(spark, texts).repartition(3), target, path)
    rows = sorted(read_token_files(spark, target).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, text in zip(rows, texts, strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.ids, row.start, row.n_tokens) == (expected, start, len(expected))
        start += len(expected)


def test_archives_round_trip(spark):
    pages = [(i, f"http://host.example/{i}", f"<html><p>{prose(i, 80)}</p></html>") for i in range(200)]
    pages += [(200, "http://host.example/a b\r\n", pages[3][2]), (201, None, None), (202, "http://x.example", ""),
              (203, "http://x.example", "é\r\n\r\n")]
    path = new_folder(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(rows) == len(pages)
    assert (rows[200].record_type, rows[200].refers_to, rows[200].payload) == ("revisit", 3, None)
    assert (rows[202].record_type, rows[202].refers_to) == ("revisit", 201)
    for page, _, html in pages:
        assert rows[page].payload_bytes == len((html or "").encode())
        if rows[page].record_type == "response":
            assert bytes(rows[page].payload).decode() == (html or "")


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select("id", rendezvous_shard(F.col("id"), [1, 1, 2]).alias("old"),
                                      rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("new"))
    assert rows.filter("old != new and new != 3").count() == 0
    sizes = {r.old: r["count"] for r in rows.groupBy("old").count().collect()}
    assert abs(sizes[2] - 10_000) < 400 and abs(sizes[0] - 5_000) < 400
    slots = with_slots(rows, "old", "id").groupBy("old").agg(
        F.min("slot"), F.max("slot") + 1, F.countDistinct("slot")).collect()
    assert all(tuple(r)[1:] == (0, sizes[r.old], sizes[r.old]) for r in slots)
    assert with_slots(rows.limit(0), "old", "id").count() == 0
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), [1, 0])


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "x", 500), ("b", None, 500)],
                                   "top string, leaf string, tokens long")
    budgets = leaf_budgets(leaves, ["top", "leaf"], {"top": F.lit(1), "leaf": F.lit(1)}, F.lit(400), 1.0)
    assert {(r.top, r.leaf): round(r.budget, 6) for r in budgets.collect()} == {
        ("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", None): 100}
    budgets = leaf_budgets(leaves, ["top", "leaf"], {"top": F.lit(1), "leaf": F.lit(1)}, F.lit(1200), 1.0)
    assert {(r.top, r.leaf): round(r.budget, 6) for r in budgets.collect()} == {
        ("a", "x"): 10, ("a", "y"): 500, ("b", "x"): 345, ("b", None): 345}


def test_mixture_meets_its_budget(spark):
    docs = documents(spark, [prose(i, 20 + i % 7 * 30) for i in range(400)])
    mixed = mix_documents(docs, volume=0.5).agg(F.sum(F.col("mix_tokens") * F.col("mix_epochs"))).first()[0]
    total = sum(20 + i % 7 * 30 for i in range(400))
    assert 0.45 * total < mixed <= 0.5 * total
    assert set(docs.columns) < set(mix_documents(docs).columns)
    assert {r.doc_id for r in mix_documents(odd_documents(spark), volume=3.0).collect()} == {3, 4, 5, 6, 7}
    assert mix_documents(no_documents(spark)).count() == 0
