"""Readers of files as the jobs receive them: JSON-lines exports, URL list
files and the media store. All inputs are made up for the tests."""

from __future__ import annotations

import json
import os

from postreel.plans import harvest as H
from postreel.sources.url_lists import read_url_files


def test_url_list_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "lists")
    os.makedirs(folder)
    lines = ["  https://suno.com/song/a  ", "", "\t", "https://SUNO.COM/song/b", "https://suno.com/song/a"]
    with open(os.path.join(folder, "mine.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    urls = H.read_url_list(read_url_files(spark, folder)).orderBy("line_id").collect()
    assert [u.url for u in urls] == ["https://suno.com/song/a", "https://SUNO.COM/song/b", "https://suno.com/song/a"]
    assert {u.list_name for u in urls} == {"mine.txt"}
    screened = H.screen_url_list(H.read_url_list(read_url_files(spark, folder))).orderBy("line_id").collect()
    assert [s.skip_reason for s in screened] == [None, "other_site", None]
