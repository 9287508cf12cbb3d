"""Test helper: write a DataFrame as one named CSV file."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from carelake.sources.csv import write_csv


def write_single_csv(spark, df, target: str) -> None:
    tmp = tempfile.mkdtemp(prefix="csv-one-")
    write_csv(df.coalesce(1), os.path.join(tmp, "out"))
    part = glob.glob(os.path.join(tmp, "out", "part-*.csv"))[0]
    shutil.move(part, target)
