"""Markup that must not part or lose text, and repeated ids; pages and texts are made up for the test."""

from __future__ import annotations

from bookpulse.llm import repeated_passages
from bookpulse.llm.main_text import parse_page


def test_hidden_elements_do_not_part_a_paragraph():
    page = "<div><p>One <script>var x = '<b>';</script>two <button>Click</button>three <svg><path/></svg>four.</p><p>Five</p></div>"
    assert [text for _, text in parse_page(page).blocks] == ["One two three four.", "Five"]


def test_ids_with_several_texts_are_kept_whole(spark):
    passage = "a passage of more than fifty bytes that two documents share, word by word"
    rows = [(1, f"first {passage}", 0), (2, f"second {passage}", 0), (2, "x" * 400, 0), (2, passage * 3, 0), (3, f"third {passage}", 0), (None, passage, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a int")
    found = sorted((row.doc_id or 0, row.n_bytes, row.n_removed > 0) for row in repeated_passages.cut_repeats(docs).collect())
    assert found == sorted((doc_id or 0, len(text), doc_id == 3) for doc_id, text, _ in rows)
