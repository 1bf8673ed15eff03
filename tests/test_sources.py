"""Reading delivered CSV text and landing it unchanged."""

from __future__ import annotations

import os
import tempfile

from panelkit.plans.layers import write_bronze
from panelkit.session import fresh_dir
from panelkit.sources import scan_delivered_csv, scan_parquet

# A made-up delivered file: quoted headers holding commas, a note with quotes and a line break,
# text that must stay exactly as delivered (spaces, decimal comma, empty value).
CSV_TEXT = (
    'Entity,Code,Year,"Carbon intensity of GDP (kg CO2e per 2021 PPP $)",'
    '"GDP per capita, PPP (constant 2021 international $)",World region according to OWID,Notes\n'
    'Alda,ALD,1990,0.5,10000,,\n'
    'Alda ,ALD , 2005,"0,25",,Europe,"said ""revised""\nsecond line"\n'
)


def test_csv_lands_as_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "carbon_1.csv"), "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    df = scan_delivered_csv(spark, folder)
    assert df.columns == [
        "entity", "code", "year", "carbon_intensity", "gdp_per_capita", "world_region", "file_path", "notes"
    ]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[1][:6] == ("Alda ", "ALD ", " 2005", "0,25", None, "Europe")
    assert rows[1][7] == 'said "revised"\nsecond line'
    assert rows[0][5] is None and rows[0][6].endswith("/carbon_1.csv")
    path = fresh_dir(spark, "bronze")
    report = write_bronze(df, path)
    assert report.rows == 2
    assert sorted(tuple(r) for r in scan_parquet(spark, path).collect()) == rows


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up deliveries: another column order, an extra column, a renamed and a missing one.
    intensity = '"Carbon intensity of GDP (kg CO2e per 2021 PPP $)"'
    (tmp_path / "a.csv").write_text(f"Code,Entity,Year,{intensity}\nAAA,Alda,1990,1\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text(f'Entity,Extra,Code,{intensity}\nBelt,"x,y",BBB,2\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text('Year,Carbon intensity (2017),Entity\n2000,3,"Ca\\na ""q""\r\nz"\n', encoding="utf-8", newline="")
    found = scan_delivered_csv(spark, str(tmp_path)).orderBy("file_path").collect()
    assert [(r.entity, r.code, r.year, r.carbon_intensity, r.extra) for r in found] == [
        ("Alda", "AAA", "1990", "1", None),
        ("Belt", "BBB", None, "2", "x,y"),
        ('Ca\\na "q"\r\nz', None, "2000", None, None),
    ]
    assert [r.carbon_intensity_2017 for r in found] == [None, None, "3"]


def test_many_files_with_few_headers(spark, tmp_path):
    # Made-up deliveries in nested folders; half of them have their columns in another order.
    for i in range(400):
        folder = tmp_path / f"day={i % 7}"
        folder.mkdir(exist_ok=True)
        text = f"Code,Entity\nC{i},E{i}\n" if i % 2 else f"Entity,Code\nE{i},C{i}\n"
        (folder / f"{i}.csv").write_text(text, encoding="utf-8")
    found = scan_delivered_csv(spark, str(tmp_path)).select("code", "entity").collect()
    assert sorted(map(tuple, found)) == sorted((f"C{i}", f"E{i}") for i in range(400))
