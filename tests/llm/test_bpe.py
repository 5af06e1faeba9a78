import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from candleworks.llm import bpe

# Made up: odd spacing, contractions, a special token inside a text, rare scripts, bytes without meaning.
ODD_TEXTS = [
    "",
    None,
    "  two  spaces\n\n\tand 'tis it's  ",
    "before <|endoftext|> after<|endoftext|>",
    "٣٤ हिन्दी 𐵀𐵁 \x1c\x85 żółć 漢字かな 🙂",
    "ab" * 700,
    "repeated words repeated words repeated words",
    "repeated words repeated words repeated words",
]


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    made = ["".join(chr(rng.choice([32, rng.randrange(1, 0x250), rng.randrange(0xE000, 0x20000)])) for _ in range(50)) for _ in range(300)]
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS + made)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_ids_and_texts_equal_the_tokenizers(documents, vocabulary_file):
    rows, docs = documents
    tokenizer = Tokenizer.from_file(vocabulary_file)
    lexicon = bpe.build_lexicon(docs, vocabulary_file, size=40)
    found = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, vocabulary_file, lexicon), vocabulary_file).collect()}
    assert len(found) == len(rows)
    for doc, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[doc]["ids"] == ids
        assert found[doc]["text"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_transducer_finds_its_words_and_no_others():
    words = {b"sing": [1], b"singing": [2, 3], b"ring": [4], b"ringing": [5, 6, 7], b"s": [8]}
    transducer = bpe.Transducer(bpe.Transducer.compile(words))
    asked = [*words, b"sin", b"singin", b"ringings", b"", b"x"]
    places = transducer.places(asked)
    got = [transducer.ids[transducer.starts[p] : transducer.starts[p + 1]].tolist() if p >= 0 else None for p in places]
    assert got == [*words.values(), None, None, None, None, None]
    # The start, one state each after s and r, and the six of the ending -inging, which both share.
    assert len(transducer.final) == 9


def test_an_empty_lexicon_and_an_empty_table(spark, vocabulary_file):
    assert bpe.Transducer(bpe.Transducer.compile({})).places([b"a"]).tolist() == [-1]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(empty, vocabulary_file).count() == 0


def test_bytes_that_form_no_character(vocabulary_file):
    known = bpe.vocabulary(vocabulary_file)
    half = known.merge("é")[:1] if len(known.merge("é")) > 1 else [known.byte_ids[0xC3]]
    assert known.spell(np.array(half)) == Tokenizer.from_file(vocabulary_file).decode(half) == "�"


def test_words_merge_together_as_they_do_alone(vocabulary_file):
    known = bpe.vocabulary(vocabulary_file)
    words = [" hello", "é漢字", "<|endoftext|>", "a" * 100, "aaaaaaa", " antidisestablishmentarianism", "x", "  "]
    ids, sizes = known.merge_all(words)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [known.merge(word) for word in words]
    assert known.merge_all([])[0].tolist() == []
