"""The launcher: every job by name, input and output."""

import os

import pytest

from namehunt import jobs
from namehunt.schemas import TOPIC_RECORD
from namehunt.sources.files import read_current


def test_jobs_run_from_the_command_line(spark, data_dir, scratch):
    tables, to = os.path.join(data_dir, "sf0.001"), lambda name: os.path.join(scratch, name)
    run = lambda job, *inputs, output: jobs.main([job, "--input", *inputs, "--output", to(output)])
    run("collect", tables, output="messages")
    run("ingest", tables, to("messages"), output="candidates")
    run("score", to("candidates"), output="scored")
    run("open-syllables", to("candidates"), output="open")
    run("recommend", to("scored"), output="recommended")
    run("histograms", tables, to("messages"), output="histograms")
    sent = read_current(spark, to("messages"), TOPIC_RECORD).collect()
    assert sent and all(r.key is None and bytes(r.value).decode().startswith('{"page": ') for r in sent)
    for report in ("scored", "open", "recommended", "histograms"):
        assert os.path.isdir(to(f"{report}/csv"))


def test_whole_chain_counts_its_outputs(spark, data_dir):
    rows = {r.output: r for r in jobs.run_all_jobs(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert list(rows) == ["messages", "candidates", "scored", "open_candidates", "histograms", "recommended"]
    assert rows["scored"]["rows"] == rows["candidates"]["rows"] > rows["open_candidates"]["rows"] > 0
    assert rows["messages"].names is None


def test_a_job_without_input_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.main(["score", "--input", os.path.join(scratch, "none"), "--output", os.path.join(scratch, "out")])
