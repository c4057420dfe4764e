import json

import pytest

from keymood.cli import main


def parse_output_rows(capsys):
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]]


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        "share" in descriptions["keyword_sentiment"]
        and "read_table" not in descriptions
    )


def test_run_command_saves_job_result(spark, small_tables, folder):
    main(
        [
            "run",
            "comments_per_second",
            "--tables",
            small_tables,
            "--save",
            f"{folder}/result",
        ]
    )
    assert spark.read.parquet(f"{folder}/result").columns == [
        "created_utc",
        "utc_time",
        "comment_count",
    ]
    with pytest.raises(SystemExit, match="stores nothing"):
        main(
            ["run", "comments_per_second", "--tables", small_tables, "--store", folder]
        )


def test_pipeline_runs_end_to_end_with_starter_word_lists(spark, tmp_path, capsys):
    # Synthetic comments.
    bodies = ["The tea is really great!", "This pizza isn't good 🍕"] * 100
    (tmp_path / "dumps").mkdir()
    lines = (
        json.dumps({"id": f"c{n}", "created_utc": n, "body": body})
        for n, body in enumerate(bodies)
    )
    (tmp_path / "dumps" / "day.ndjson").write_text("\n".join(lines))
    for command in (
        "ingest --dumps {0}/dumps --raw {0}/raw --output {0}/ingest",
        "enrich --raw {0}/raw --processed {0}/processed --output {0}/enrich",
        "train --processed {0}/processed --output {0}/model",
        "score --processed {0}/processed --snapshots {0}/snapshots --classifier {0}/model --output {0}/score",
        "serve --snapshots {0}/snapshots --output {0}/serving",
        "lookup Tea pizza jam --serving {0}/serving",
    ):
        main([arg.format(tmp_path) for arg in command.split()])
    assert parse_output_rows(capsys) == [
        ["Tea", "ok", "100", "0", "100.0", "100"],
        ["pizza", "ok", "0", "200", "0.0", "200"],
        ["jam", "unknown", "0", "0", "NULL", "0"],
    ]
    main(["predict", "Really great", "Isn't good", "--classifier", f"{tmp_path}/model"])
    assert [row[-1] for row in parse_output_rows(capsys)] == ["Positive", "Negative"]
