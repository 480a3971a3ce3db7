import hashlib
import re

from touchline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from touchline.llm.simhash import drop_near_duplicates

from .rows import ODD, prose, table


def expected(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    out = {}
    for body, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            out[i] = (keep, len(ids), i == keep, hashlib.sha256(body.encode()).hexdigest())
    return out


def test_groups_match_brute_force(spark):
    copied = prose(1, 300)
    # One text is most of the table, so its bucket can't be split and needs overflow pages.
    texts = ODD + [prose(i, 40) for i in range(60)] + [copied.replace(" ", " " * (1 + i % 3)) for i in range(150)]
    found = {r[0]: tuple(r[1:]) for r in exact_duplicates(table(spark, texts)).collect()}
    assert found == expected(texts)


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert exact_duplicates(table(spark, [])).count() == 0
    odd = table(spark, ["a b", "c"]).unionByName(table(spark, ["ab"])).selectExpr("nullif(doc_id, 1) doc_id", "text")
    found = {(r.doc_id, r.group_size) for r in exact_duplicates(odd).collect()}
    assert found == {(0, 2), (None, 1)}


def test_drop_keeps_columns_and_one_of_each_group(spark):
    docs = table(spark, ["a b", "ab", "c", None, ""])
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3]


def test_repeated_rows_null_ids_and_text_ids_leave_one_each(spark):
    texts = ["a b", "ab", "c", "d"]
    docs = table(spark, texts).unionByName(table(spark, texts))
    for ids in ("doc_id", "CAST(null AS long)", "concat('id-', doc_id)"):
        odd = docs.selectExpr(f"{ids} AS doc_id", "text", "lang")
        left = sorted(r.text.replace(" ", "") for r in drop_exact_duplicates(odd).collect())
        assert left == ["ab", "c", "d"]
        assert sorted(r.text for r in drop_near_duplicates(odd).collect()) == sorted(texts)
    named = docs.selectExpr("concat('id-', doc_id) AS doc_id", "text")
    assert {(r.doc_id, r.keep_id) for r in exact_duplicates(named).collect()} == {
        ("id-0", "id-0"), ("id-1", "id-0"), ("id-2", "id-2"), ("id-3", "id-3")
    }
