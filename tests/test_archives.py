"""Reading cells from yearly ZIP archives."""

import os
import tempfile
import zipfile

import pyarrow as pa
import pytest

from costlens.plans.reports import refresh_from_files
from costlens.sources import archives
from costlens.sources.archives import read_cell_archives, read_records


def test_archive_members_by_name_and_case(spark):
    # Made-up archive: two cell members in mixed case, a readme, a short record and one that an
    # unquoted comma makes too long; both of these are no cells.
    folder = tempfile.mkdtemp(prefix="costlens-zip-")
    with zipfile.ZipFile(os.path.join(folder, "HOSP10FY2020.ZIP"), "w") as zf:
        zf.writestr("HOSP10_2020_ALPHA.CSV", '100001,S200001,300,200,"011300"\n100002,S200001,300,00200,NAME, INC\n')
        zf.writestr("sub/hosp10_2020_nmrc.csv", "100001,G000000,5000,100,1234.0\n100003,G000000\n")
        zf.writestr("README.txt", "not cells\n")
    with zipfile.ZipFile(os.path.join(folder, "other.zip"), "w") as zf:
        zf.writestr("Hosp10_2019_Nmrc.csv", "90001,A700003,300,01100,-5\n")
    rows = sorted(
        (
            (r["kind"], r["year"], r["report_id"], r["worksheet"], r["line"], r["col"], r["value"])
            for r in read_cell_archives(spark, folder).collect()
        ),
        key=str,
    )
    assert rows == [
        ("alpha", 2020, 100001, "S200001", 300, "00200", "011300"),
        ("nmrc", 2019, 90001, "A700003", 300, "01100", "-5"),
        ("nmrc", 2020, 100001, "G000000", 5000, "00100", "1234.0"),
    ]
    rejected = read_records(spark, folder).where("rejected IS NOT NULL").select("file_name", "rejected")
    assert sorted(tuple(r) for r in rejected.collect()) == [
        ("HOSP10_2020_ALPHA.CSV", "100002,S200001,300,00200,NAME, INC"),
        ("sub/hosp10_2020_nmrc.csv", "100003,G000000"),
    ]


# A made-up delivery: an early file, a later one that amends it, and broken records in both kinds.
LANDED = {
    "20210101T060000/HOSP10_2020_ALPHA.csv": '7,S200001,300,100,"Old, Name"\n',
    "20210101T060000/HOSP10_2020_NMRC.csv": "7,G000000,5000,100,1\n",
    "20220101T060000/x/Hosp10_2020_alpha.csv": (
        '7,S200001,300,00100," A ""B"", é\r\nC "\n7,S200001,100,00100,""\n7,S200001,300,00200,011300\n8,S200001\n'
        '9,S200001,14100,00100,\n'
    ),
    "20220101T060000/x/Hosp10_2020_nmrc.csv": "7,G000000,5000,00100,2.5E6\n7,G000000,5000,00100,2.5E6\n8,a,b,c,d,e\nz,G000000,5000,00100,1\n",
}


@pytest.mark.parametrize("zipped", [False, True])
def test_reports_from_landed_files(spark, tmp_path, zipped):
    for name, text in LANDED.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if zipped:
            with zipfile.ZipFile(path.with_suffix(".ZIP"), "w") as archive:
                archive.writestr(path.name, text)
        else:
            path.write_text(text, newline="")
    out = str(tmp_path / "out")
    reports = refresh_from_files(spark, str(tmp_path), out)
    rows = {r["report_id"]: r for r in reports.collect()}
    assert set(rows) == {7, 9}
    assert rows[7]["hospital_name"] == ' A "B", é\r\nC '
    assert (rows[7]["street"], rows[7]["ccn"], rows[7]["long_term_liabilities"]) == (None, "011300", 2.5e6)
    assert (rows[7]["network"], rows[9]["network"]) == (None, "Part of Network")
    aside = spark.read.parquet(f"{out}/landed_records").where("NOT is_cell")
    assert sorted(r["rejected"] for r in aside.collect()) == ["8,S200001", "8,a,b,c,d,e", "z,G000000,5000,00100,1"]
    assert all("hosp10_2020" in r["file_name"].lower() for r in aside.collect())


def test_records_at_the_borders_of_blocks(tmp_path, monkeypatch):
    """Line breaks inside quotes, empty lines and rejected records, in files of many blocks and of none."""
    monkeypatch.setattr(archives, "BLOCK_BYTES", 64)
    # Made-up records: every seventh one is too short.
    text = "".join(f'{i},S2,{i},100,"a ""{i}""\r\n, b"\n\n' + (f"{i},short\n" if i % 7 == 0 else "") for i in range(50))
    for name, content in {"hosp10_2020_alpha.csv": text, "hosp10_2021_alpha.csv": "", "hosp10_2023_alpha.csv": "\n\n", "hosp10_2022_alpha.csv": '1,"x\ny"'}.items():
        (tmp_path / name).write_text(content, newline="")
    paths = [str(p) for p in sorted(tmp_path.iterdir())]
    source = pa.RecordBatch.from_pydict({"path": [f"file://{p}" for p in paths], "landed_at": ["t"] * 4})
    rows = pa.Table.from_batches(archives._read_files(iter([source]))).to_pylist()
    assert [(r["report_id"], r["value"]) for r in rows if r["rejected"] is None] == [
        (str(i), f'a "{i}"\r\n, b') for i in range(50)
    ]
    assert [r["rejected"] for r in rows if r["rejected"]] == [f"{i},short" for i in range(0, 50, 7)] + ["1,x\ny"]
