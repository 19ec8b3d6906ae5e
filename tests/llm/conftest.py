import pytest

from tripsieve.llm import collisions, components, line_dedup, tiles
from tripsieve.sources import scratch


@pytest.fixture
def large_input_plans(spark, monkeypatch):
    """Lower all size thresholds so small tables use the large-input code paths: no broadcasts and many shards."""
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(collisions, "SHARD_POSTINGS", 500)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    monkeypatch.setattr(tiles, "TILE_VALUES", 2048)
    monkeypatch.setattr(tiles, "TILE_ITEMS", 8)
    monkeypatch.setattr(line_dedup, "BUCKET_PART", 8)
    monkeypatch.setattr(line_dedup, "PASS_POSTINGS", 25_000)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def scratch_sizes(tmp_path, monkeypatch):
    """Record the total size in bytes of all scratch tables just before each cleanup."""
    sizes, original_cleanup = [], scratch._give_back

    def record_size_and_clean_up(spark, path):
        sizes.append(sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")))
        original_cleanup(spark, path)

    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    monkeypatch.setattr(scratch, "_give_back", record_size_and_clean_up)
    return sizes
