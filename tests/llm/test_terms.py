import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantferry.llm.terms import (
    LETTERS,
    LETTERS_AND_DIGITS,
    lookup_term_ids,
    split_terms,
)
from tests.llm.corpora import alphanumeric_runs, letter_runs


@pytest.mark.parametrize(
    "alphabet, by_pattern",
    [(LETTERS, letter_runs), (LETTERS_AND_DIGITS, alphanumeric_runs)],
)
@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(st.characters(max_codepoint=0x17F) | st.just("\U0001f600")), min_size=2
    )
)
def test_split_terms_matches_regex_tokenizer(alphabet, by_pattern, texts):
    terms, n_terms = split_terms(pa.array(texts)[1:], alphabet)
    assert terms.to_pylist() == [
        term for text in texts[1:] for term in by_pattern(text)
    ]
    assert n_terms.tolist() == [len(by_pattern(text)) for text in texts[1:]]


def test_out_of_vocabulary_term_maps_to_minus_one():
    assert lookup_term_ids(
        pa.array(["b", "a"]), pa.array(["a", "c", "b"])
    ).tolist() == [1, -1, 0]
