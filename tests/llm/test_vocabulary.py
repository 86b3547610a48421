import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import vocabulary
from halfstar.llm.vocabulary import Vocabulary

# Synthetic terms around the key size boundary that differ only in length or last byte.
SIMILAR_BYTE_STRINGS = sorted(
    {
        fill * size + suffix
        for fill in (b"\0", b"a")
        for size in range(20)
        for suffix in (b"", b"\x0f", b"\xff")
    }
)
NUMBERS = [-(2**63), 2**63 - 1, *range(-500, 500)]


@pytest.mark.parametrize("share_known", [0, 0.5, 1])
@pytest.mark.parametrize(
    "distinct", [SIMILAR_BYTE_STRINGS, NUMBERS], ids=["binary", "integer"]
)
def test_encode_assigns_unique_id_per_term(monkeypatch, distinct, share_known):
    monkeypatch.setattr(vocabulary, "CHUNK_TERMS", 50)
    monkeypatch.setattr(vocabulary, "SLOTS_PER_TERM", 1)
    rng = random.Random(1)
    known_terms = rng.sample(distinct, int(share_known * len(distinct)))
    terms = pa.array(rng.choices(distinct, k=3000))
    vocab = Vocabulary(pa.table({"term": pa.array(known_terms, terms.type)}))
    for batch in (terms, terms[7:], terms[:0]):
        term_ids, oov_terms = vocab.encode(batch)
        terms_by_id = known_terms + oov_terms.to_pylist()
        assert [terms_by_id[term_id] for term_id in term_ids] == batch.to_pylist()
        assert sorted(oov_terms.to_pylist()) == sorted(
            set(batch.to_pylist()) - set(known_terms)
        )


def test_hash_index_is_built_once_and_not_pickled(monkeypatch):
    vocab = Vocabulary(pa.table({"term": np.arange(1000)}))
    batch = pa.array([3, 2000, 3])
    pickled_size = len(pickle.dumps(vocab))
    original_keys = vocabulary._keys
    hashed_term_counts = []
    vocab.encode(batch)
    monkeypatch.setattr(
        vocabulary,
        "_keys",
        lambda terms: hashed_term_counts.append(len(terms)) or original_keys(terms),
    )
    assert vocab.encode(batch)[0].tolist() == [3, 1000, 3]
    assert hashed_term_counts == [3] and len(pickle.dumps(vocab)) == pickled_size
