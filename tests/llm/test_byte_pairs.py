"""The byte-pair automaton: against the library that defines the vocabulary, and round trips."""

from __future__ import annotations

import os
import random

import pytest

from riskframe.llm import byte_pairs
from tests.llm.helpers import ODD, by_id, documents, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_random_texts_get_the_ids_of_the_library(library):
    encoder, draw = byte_pairs.Encoder(byte_pairs.Vocabulary.load()), random.Random(5)
    alphabets = ["aeiou rst\n", " \t\n\r  x", "ab", "0129 .,'", "漢字ß𝄞é \x85", "'stmdrvel ", " =-_/#*", "<|endoftext|> a"]
    for _ in range(4000):
        text = "".join(draw.choices(draw.choice(alphabets), k=draw.randrange(40))) + draw.choice(["", "", "<|endoftext|> b"])
        ids = [int(i) for part, _ in encoder.encode_text(text) for i in part.split(",")]
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
    assert encoder.decode([encoder.encode_word("é".encode())[0]]) == "é" and encoder.decode([255]) == library.decode([255])


def test_merges_of_equal_parts_and_merges_that_never_happen():
    a, b, c = 97, 98, 99
    # aa, then aaaa; bc goes before ab, so "abc" is never ab + c; b + ca can't follow once bc is there.
    merges = ((a, a, 256), (256, 256, 257), (b, c, 258), (a, b, 259), (259, c, 260))
    automaton = byte_pairs.TokenAutomaton(merges)
    assert 260 not in automaton.made
    assert automaton.has_arc(256, a) and not automaton.has_arc(a, a) and not automaton.has_arc(a, 256)
    assert automaton.has_arc(257, 256) and not automaton.has_arc(256, 257)


def test_documents_make_the_round_trip(spark, library):
    texts = [prose(k, 50) + " it's 12%!\n" for k in range(20)] + ODD + ["ends in <|endoftext|>", prose(1, 50)]
    docs = documents(spark, texts)
    encoded = byte_pairs.encode_documents(docs)
    found = by_id(encoded)
    assert all(found[i]["ids"] == library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts))
    assert {i: r["text"] for i, r in by_id(byte_pairs.decode_documents(encoded)).items()} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_pairs.encode_documents(docs.limit(0)).count() == 0


def test_report_holds_digests_of_ids_and_text(spark, tmp_path, library):
    import hashlib

    texts = [prose(3, 40), None, "", "x" * 3000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = by_id(byte_pairs.byte_pair_report(spark, str(tmp_path)))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text or "")]
        assert tuple(found[i]) == (i, len(ids), *digests)
