import os
import random

from tokenizers import Tokenizer

from touchline.llm.bpe import decode_documents, encode_documents, pieces
from touchline.llm.tables import read_table

from .rows import ODD, prose, table


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(docs):
    plain = Tokenizer.from_file(tokenizer_path())
    stored_ids = encode_documents(docs, tokenizer_path(), decode=True).withColumnRenamed("decoded", "at_once")
    found = decode_documents(stored_ids, tokenizer_path()).collect()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(found) == len(text)
    for row in found:
        ids = plain.encode(text[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == row.at_once == plain.decode(ids, skip_special_tokens=False)


def test_ids_are_those_of_whole_texts(spark):
    pick = random.Random(2)
    marks = [" ", "\n", "\t", "a", "'", "'re", "é", "1", "!", "_", "　", "<|", "<|endoftext|>", "\x85", "\xa0", "🙂", "日"]
    noise = ["".join(pick.choices(marks, k=n)) for n in (5, 50, 3000, 9000) for _ in range(15)]
    check(table(spark, ODD + noise + [prose(1, 2000), prose(1, 2000) + prose(2, 500)]))


def test_ids_of_the_document_table(spark, sf_small):
    check(read_table(spark, sf_small, "documents"))


def test_a_passage_is_cut_alike_in_other_surroundings():
    passage = prose(9, 3000)
    one, two = pieces(prose(1, 700) + passage), pieces(prose(2, 900) + passage + prose(3, 50))
    assert "".join(one) == prose(1, 700) + passage
    assert sum(map(len, set(one) & set(two))) > 0.8 * len(passage)


def test_very_long_runs(spark):
    """Such texts are made up for the test."""
    chinese = "".join(random.Random(3).choices("的一是在不了有和人这中大为上个国我以要他", k=300_000))
    check(table(spark, [" " * 1_100_000, "a" + "\n" * 1_100_000 + " b", chinese, "ab" * 200_000, "x" + " " * 70_000 + "x"]))


def test_chinese_passages_are_cut_alike():
    pick = random.Random(5)
    text = "".join(pick.choices("的一是在不了有和人这中大为上个国我以要他，。", k=40_000))
    one, two = pieces(text), pieces("他说：" + text[7000:])
    assert "".join(one) == text and sum(map(len, set(one) & set(two))) > 0.7 * len(text)


def test_empty_table(spark):
    assert encode_documents(table(spark, []), tokenizer_path()).count() == 0
