import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bidtrail.llm.buffers import BoundedCache


@settings(deadline=None)
@given(st.lists(st.lists(st.text("abé", max_size=3))), st.sampled_from([0, 60, 2**20]))
def test_cache_matches_wrapped_function_and_computes_once_within_capacity(
    batches, max_bytes
):
    computed_keys = []

    def repeat_twice(texts):
        computed_keys.extend(texts.to_pylist())
        return pa.array([2 * text.encode() for text in texts.to_pylist()], pa.binary())

    cache = BoundedCache(repeat_twice, max_bytes)
    for texts in batches:
        assert cache(pa.array(texts, pa.string())).to_pylist() == [
            2 * t.encode() for t in texts
        ]
    assert max_bytes < 2**20 or len(computed_keys) == len(set(computed_keys))
