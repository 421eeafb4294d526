"""Export files with differing headers and encodings; the files are made up for the test."""

import os

from orderlens.schemas import EXPORT_COLUMNS
from orderlens.sources.exports import read_export_folder


def test_encodings_quotes_and_broken_records(spark, scratch):
    fields = ["7", "O-1", "1/2/2025", "", '""', " C ", '"Zoé, ""Z""\nLund"', "NA", "a\\b", "x", "01040", "West", "P", "c", "s", "name", "0.1", "2", "0.2", "-1e-3"]
    good, folder = ",".join(fields), f"{scratch}/exports"
    for name, encoding in (("a.csv", "utf-8"), ("b.csv", "latin-1")):
        os.makedirs(f"{folder}/source_file={name}")
        with open(f"{folder}/source_file={name}/part", "w", encoding=encoding, newline="") as file:
            file.write("\n".join([",".join(EXPORT_COLUMNS).replace("_", " ").title(), good, "é,b", good + ",more", ""]))
    files = spark.createDataFrame([("a.csv", "UTF-8"), ("b.csv", "ISO-8859-1")], "source_file string, encoding string")
    rows = read_export_folder(spark, folder, files).collect()
    expected = (7, "O-1", "1/2/2025", None, "", " C ", 'Zoé, "Z"\nLund', "NA", "a\\b", "x", "01040", "West", "P", "c", "s", "name", 0.1, 2, 0.2, -0.001)
    for name in ("a.csv", "b.csv"):
        own = [tuple(r)[1:] for r in rows if r.source_file == name]
        assert own == [(*expected, None), (*[None] * 20, "é,b"), (*[None] * 20, good + ",more")]
