import threading

from tallyfold.llm import batches


def test_reads_ahead_only_when_consumer_stalls(monkeypatch):
    def generate_numbers():
        yield 0
        second_item_requested.set()
        yield from range(1, 100)

    second_item_requested = threading.Event()
    results = batches.map_with_read_ahead(str, generate_numbers())
    assert next(results) == "0" and not second_item_requested.is_set()
    results.close()

    monkeypatch.setattr(batches, "_STALL_SECONDS", 0.01)
    stalled_results = batches.map_with_read_ahead(str, generate_numbers())
    assert next(stalled_results) == "0" and second_item_requested.wait(30)
    assert list(stalled_results) == [str(n) for n in range(1, 100)]
