import pytest

from motionfeed.catalog import QUERIES
from motionfeed.cli import main
from motionfeed.config import Deployment
from motionfeed.sinks.warehouse import open_warehouse
from tests.builders import record, write_lines
from tests.compare import assert_same_rows

PATH_KEYS = "sensor_files sensor_table located_files staging_table readings_table unmatched_table checkpoints"


@pytest.fixture
def config(tmp_path):
    lines = [
        *[f'{name} = "{tmp_path / name}"' for name in PATH_KEYS.split()],
        'warehouse_table = "readings"',
        f'topic = {{ format = "parquet", options = {{ path = "{tmp_path / "topic"}" }} }}',
        f'warehouse = {{ format = "parquet", options = {{ path = "{tmp_path / "warehouse"}" }} }}',
    ]
    (tmp_path / "site.toml").write_text("\n".join(lines))
    return str(tmp_path / "site.toml")


def test_run_loads_files_into_warehouse(spark, tmp_path, config):
    write_lines(tmp_path / "sensor_files", "a.json", {"Index": 4})
    write_lines(tmp_path / "located_files", "a.json", record(id="a"), record(id="b"))
    warehouse = open_warehouse(
        spark, "readings", "parquet", {"path": str(tmp_path / "warehouse")}
    )

    main(
        [
            "run",
            config,
            "ingest",
            "stage",
            "publish",
            "publish",
            "republish",
            "consume",
            "export",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sensor_table")).select("user_id"), [(4,)]
    )
    assert_same_rows(warehouse.read().select("id"), zip("aabb"))
    main(["run", config, "merge"])
    assert_same_rows(warehouse.read().select("id"), zip("ab"))


def test_export_new_is_incremental(spark, tmp_path, config):
    write_lines(tmp_path / "located_files", "a.json", record())
    warehouse = open_warehouse(
        spark, "readings", "parquet", {"path": str(tmp_path / "warehouse")}
    )
    main(
        [
            "run",
            config,
            "stage",
            "publish",
            "consume",
            "export_new",
            "republish",
            "consume",
            "export_new",
        ]
    )
    assert warehouse.read().count() == 2


def test_deploy_applies_per_stream_start_positions_and_previews(
    spark, tmp_path, config
):
    write_lines(tmp_path / "located_files", "a.json", record(id="a"), record(id="b"))
    with open(config, "a") as config_file:
        print(
            f'\n[streams.later]\nsource = "topic"\ntable = "{tmp_path / "later"}"',
            file=config_file,
        )
        print(
            'start = { sequence_number = 0, inclusive = false }\npreviews = ["rows"]',
            file=config_file,
        )
    main(["run", config, "stage", "publish"])
    main(["deploy", config, "--keep-running"])
    assert_same_rows(spark.table("later_rows").select("id"), [("b",)])
    assert not spark.catalog.tableExists("later_bodies")


def test_query_writes_result(spark, odd_dir, tmp_path):
    main(["query", "preview_latest_readings", odd_dir, "--out", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_example_config_reads_credentials_from_environment(pytestconfig, monkeypatch):
    # Dummy credentials for this test only.
    monkeypatch.setenv("WAREHOUSE_USER", "nobody")
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "not-a-real-secret")
    deployment = Deployment.load(pytestconfig.rootpath / "motionfeed.example.toml")
    assert deployment.warehouse.options["password"] == "not-a-real-secret"
    assert "not-a-real-secret" not in repr(deployment)
