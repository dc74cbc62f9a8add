"""Exports and yearly ads read from files, compared with Python's own CSV reader and with the file names."""

import csv
import datetime as dt
import random

import pytest

from jobstar.schemas import DICE_STAGE_COLUMNS
from jobstar.sources import jsonlines

WIDTH = len(DICE_STAGE_COLUMNS)


def write_exports(folder):
    """Made-up exports with quoted commas, quotes and line ends in every field."""
    rng = random.Random(5)
    piece = lambda: rng.choice(["a", "é", ",", '"', "\n", "\r\n", " ", "x y", ""])
    for name in ("first.csv", "second part+1.csv", "sub/third.csv"):
        path = folder / name
        path.parent.mkdir(exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(DICE_STAGE_COLUMNS)
            for i in range(60):
                row = ["".join(piece() for _ in range(rng.randrange(8))) for _ in range(WIDTH - (i % 20 == 3))]
                row[1] = rng.choice(["3/5/2024", "12/31/2023", "", "2024-03-05", "13/1/2024"])
                writer.writerow(row)


@pytest.fixture
def tiny_blocks(spark):
    """Files are read in blocks of a few hundred bytes, so records cross them."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_only_the_chosen_years_are_opened(spark, tmp_path):
    for year in (2014, 2015, 2017):
        (tmp_path / f"{year}.json").write_text(f'{{"AG_NAMN": "agency {year}"}}\n{{"AG_NAMN": null}}\n')
    (tmp_path / "2016.json").write_text("{}\n")
    (tmp_path / ".2016.json.crc").write_bytes(b"crc\0\0\0\2\0damaged")  # a checksum that does not match
    (tmp_path / "notes.json").write_text("no year")
    staged = jsonlines.json_paths_stage(jsonlines.read_years(spark, str(tmp_path), 2014, 2015))
    assert sorted((r["file_year"], r["agency_name"] or "") for r in staged.collect()) == [
        (2014, ""), (2014, "agency 2014"), (2015, ""), (2015, "agency 2015")]
    assert list(jsonlines.year_files(spark, str(tmp_path))) == [2014, 2015, 2016, 2017]
    with pytest.raises(Exception, match="(?i)checksum"):
        jsonlines.read_years(spark, str(tmp_path), 2016, 2016).collect()
    assert jsonlines.read_years(spark, str(tmp_path), 1990, 2000).count() == 0
