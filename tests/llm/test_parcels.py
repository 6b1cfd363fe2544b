import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dropmart.llm.parcels import pack_records, unpack_records

VALUES = st.sampled_from([0, 1, 255, 256, 2**63]) | st.integers(0, 2**64 - 1)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 300, 2**40]), VALUES, VALUES, st.just(0)))
)
def test_round_trip_preserves_records_and_order_per_shard(records):
    packed_batch = pack_records(*np.array(records, np.uint64).reshape(-1, 4).T)
    actual = [
        (shard, *record)
        for shard, columns in zip(
            packed_batch["shard"].to_pylist(), unpack_records([packed_batch])
        )
        for record in columns.T.tolist()
    ]
    assert actual == sorted(records, key=lambda record: record[0])
    assert len(packed_batch) == len({record[0] for record in records})
