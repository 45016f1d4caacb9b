import os

import pytest

from marketlake.llm.token_rollup import Tokenizer, TokenRollup
from marketlake.session import new_run_dir

CHANGES = "doc_id long, text string, source string, lang string, deleted boolean"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_totals_follow_changes_and_repeats_change_nothing(spark, tokenizer):
    def n(text):
        return len(tokenizer.encoding.encode_ordinary(text))

    def found():
        return {(r.source, r.lang): (r.docs, r.tokens) for r in rollup.totals().collect()}

    rollup = TokenRollup(spark, new_run_dir(spark, "test-totals"))
    assert found() == {}
    first = [(1, "one two", "a", "en", False), (2, "three", "a", "en", False), (3, None, None, "de", None), (4, "vier", "b", "de", False)]
    assert rollup.commit(1, spark.createDataFrame(first, CHANGES), tokenizer)
    assert found() == {("a", "en"): (2, n("one two") + n("three")), (None, "de"): (1, 0), ("b", "de"): (1, n("vier"))}
    second = spark.createDataFrame(
        [(1, "one two three four", "a", "en", False), (2, None, None, None, True), (4, "vier", "a", "en", False), (9, "x", "a", "en", True)], CHANGES
    )
    assert rollup.commit(2, second, tokenizer)
    after = {("a", "en"): (2, n("one two three four") + n("vier")), (None, "de"): (1, 0)}
    assert found() == after
    assert not rollup.commit(2, second, tokenizer)
    assert not rollup.commit(1, second, tokenizer)
    assert found() == after


def test_a_late_batch_is_refused(spark, tokenizer):
    rollup = TokenRollup(spark, new_run_dir(spark, "test-totals"))
    none = spark.createDataFrame([], CHANGES)
    assert rollup.commit(5, none, tokenizer) and rollup.totals().collect() == []
    with pytest.raises(ValueError, match="too late"):
        rollup.commit(4, none, tokenizer)
