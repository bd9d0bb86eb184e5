"""Landed CSV files read in many small parts, against the reader that takes each file whole."""

from __future__ import annotations

import pytest
from arflow.sources.landed import scan_landed_csv, stored_lines

HEADER = "Nome Cliente;Telefone;Data de Vencimento;Valor R$"


@pytest.fixture
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_one_file_is_read_by_several_tasks(spark, tmp_path, small_parts):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *["Ana;118;01/02/2024;5,00"] * 500]))
    lines = stored_lines(spark, str(tmp_path))
    assert lines.select("part").distinct().count() > 50


def test_an_empty_folder_gives_no_rows(spark, tmp_path):
    assert scan_landed_csv(spark, str(tmp_path)).count() == 0
