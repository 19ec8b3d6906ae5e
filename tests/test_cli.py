from pathlib import Path

import pytest

from tests.builders import make_messages_df, make_payload
from tests.support import collect_column
from tripsieve.cli import build_parser, main
from tripsieve.forest.store import ModelStore
from tripsieve.plans.catalog import QUERIES
from tripsieve.sources.lake import VersionedLake
from tripsieve.sources.topics import FolderTopic


def test_parser_defaults():
    parse = build_parser().parse_args
    detect = parse(["detect"])
    train = parse(["train", "--trips", "t"])
    publish = parse(["publish", "--trips", "t"])
    assert (detect.trigger, detect.starting_offsets, detect.broker) == (
        "30 seconds",
        "latest",
        "localhost:9092",
    )
    topics = (detect.input_topic, detect.normal_topic, detect.alerts_topic)
    assert topics == ("taxi.trips", "taxi.normal", "taxi.anomalies")
    assert (
        train.trees,
        train.contamination,
        train.seed,
        train.normal,
        train.anomalous,
    ) == (100, 0.05, 42, 5000, 250)
    assert publish.limit == 10_000


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_missing_model_exits_with_clear_error(spark, folder):
    with pytest.raises(SystemExit, match="There is no model"):
        main(["detect", "--model", folder, "--topics-dir", folder, "--output", folder])


def test_cli_workflow_end_to_end(spark, data_root, folder, capsys):
    trips = f"--trips {data_root}/sf0.001/trips.parquet"
    model = f"--model {folder}/model"
    topics = f"--topics-dir {folder}/topics"

    def run(command: str) -> None:
        main(command.split())

    def count_rows(path: str) -> int:
        return spark.read.parquet(f"{folder}/{path}").count()

    run(f"train {trips} {model} --trees 10")
    run(f"train {trips} {model} --trees 20 --keep-earlier")
    assert [
        forest.n_trees for forest in ModelStore(spark, f"{folder}/model").all()
    ] == [10, 20]

    run(f"publish {trips} {topics} --limit 300 --spike-rate 0.05")
    run(
        f"detect {model} {topics} --output {folder}/out --starting-offsets earliest --catch-up"
    )
    assert (
        count_rows("out/lake")
        == count_rows("topics/taxi.anomalies") + count_rows("topics/taxi.normal")
        == 300
    )
    assert collect_column(spark.read.parquet(f"{folder}/out/progress"), "messages") == [
        300
    ]
    run(f"reconcile {topics} --output {folder}/out")
    assert capsys.readouterr().out.count("as_expected|  300") == 2

    run(f"compact --lake {folder}/out/lake --output {folder}/tidy")
    compacted_count = count_rows("tidy/v000001")
    run(f"merge --lake {folder}/tidy {model} {topics} --rejects {folder}/rejects")
    for command in (f"rescore {model}", f"rescore {model}", "compact"):
        run(f"{command} --lake {folder}/tidy --output {folder}/tidy")
    assert VersionedLake(f"{folder}/tidy").current(spark).endswith("v000005")
    assert count_rows("tidy/v000005") == compacted_count
    run(f"route --lake {folder}/tidy --topics-dir {folder}/refill")
    assert (
        count_rows("refill/taxi.anomalies") + count_rows("refill/taxi.normal")
        == compacted_count
    )
    labels = f"--labels {data_root}/sf0.001/trip_labels.parquet"
    run(
        f"retrain --lake {folder}/tidy {trips} {labels} {model} --output {folder}/trial"
    )
    assert count_rows("trial/decision") == 2

    table_by_command = {
        f"deduplicate {model}": "kept",
        f"window-rates {model}": "untimely",
        f"vendor-totals {model}": "totals",
        f"slice-metrics {model}": "slices",
        f"score-releases {model}": "scored",
        "alert-bursts": "summaries",
    }
    for command, table in table_by_command.items():
        run(f"{command} {topics} --output {folder}/{table} --catch-up")
        assert count_rows(f"{table}/{table}") > 0

    run(f"score {trips} {model} --output {folder}/results")
    run(f"backfill {trips} {model} --output {folder}/history")
    run(f"backfill {trips} {model} --output {folder}/history --redo 2025-02")
    run(f"export-json {trips} --output {folder}/export")
    run(f"import-json --files {folder}/export --output {folder}/imported")
    run(f"query validate_trips --data {data_root}/sf0.001 --output {folder}/valid")
    assert (
        count_rows("results")
        == count_rows("history/lake")
        == count_rows("imported/trips")
        == count_rows("valid")
    )
    assert count_rows("imported/broken_files") == 0
    run(f"export-json {trips} --output {folder}/export --limit 50 --lines")
    assert spark.read.text(f"{folder}/export").count() == 50


def test_imports_files_and_quarantines_invalid_messages(spark, folder):
    Path(folder, "files").mkdir()
    Path(folder, "files/one.json").write_bytes(b"[" + make_payload() + b"]")
    main(
        ["import-json", "--files", f"{folder}/files", "--output", f"{folder}/imported"]
    )
    imported_df = spark.read.parquet(f"{folder}/imported/trips")
    imported_df.selectExpr("bigint(item_no) AS row_id", "*").write.parquet(
        f"{folder}/trips"
    )

    topic = FolderTopic(f"{folder}/taxi.trips")
    stream_args = ["--topics-dir", folder, "--catch-up"]
    main(
        [
            "publish-stream",
            "--trips",
            f"{folder}/trips",
            "--output",
            f"{folder}/publisher",
            *stream_args,
        ]
    )
    topic.publish(make_messages_df(spark, [None, make_payload(tip_amount="3")]))
    main(["quarantine", "--output", f"{folder}/quarantine", *stream_args])
    for _ in range(2):
        main(
            [
                "repair",
                "--rejects",
                f"{folder}/quarantine/rejects",
                "--topics-dir",
                folder,
            ]
        )
    assert topic.read(spark).count() == 4
    assert collect_column(
        spark.read.parquet(f"{folder}/quarantine/rejects"), "reasons"
    ) == ["malformed", "tip_amount:missing"]
