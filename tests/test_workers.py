import time

import pyarrow as pa

from siftmill import workers


def test_prefetches_input_while_output_is_blocked_and_preserves_order(monkeypatch):
    monkeypatch.setattr(workers, "_STUCK_SECONDS", 0.01)
    monkeypatch.setattr(workers, "_RELIEF_BYTES", 8)
    produced_ids = []

    def generate_batches():
        for batch_id in range(500):
            produced_ids.append(batch_id)
            yield pa.record_batch({"n": [batch_id]})

    results = workers.map_without_deadlock(lambda batches: batches, generate_batches())
    first_batch = next(results)
    time.sleep(0.5)
    assert 1 < len(produced_ids) < 50
    assert [batch["n"][0].as_py() for batch in (first_batch, *results)] == list(
        range(500)
    )
