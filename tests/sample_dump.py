"""A synthetic four-record dump for tests. Its expected results were computed by hand."""

from __future__ import annotations

from pathlib import Path

TEXT = """\
Total items: 4

Id:   0
ASIN: A0
  discontinued product

Id:   1
ASIN: A1
  title: Tides Subtitle: A Guide
  group: Book
  salesrank: 500
  similar: 2  A2  Z9  A3  A0
  categories: 2
   |Books[10]|Science[11]|General[12]
   |Books[10]|Travel[13]|General[14]
  reviews: total: 4
    2003-4-9  cutomer: C1  rating: 5  votes:   4  helpful:   3
    2003-4-9  cutomer: C1  rating: 1  votes:   9  helpful:   9
    2003-4-9  cutomer: C2  rating: 4  votes:   0  helpful:   0
    2003-11-20  Customer: C3  rating: 2  votes:   8  helpful:   3

Id:   2
ASIN: A2
  title: Star Pilot
  group: Video Games
  salesrank: -1
  similar: 0
  categories: 1
   |[20]|Arcade[21]|Misc
  reviews: total: 1
    2004-1-2  cutomer: C1  rating: 3  votes:   8  helpful:   1

Id:   3
ASIN: A3
  title: Maps
  group: Book
  salesrank: 20
  similar: 2  A3  A3
  categories: 1
   |Books[10]|Travel[13]
  reviews: total: 1
    2005-6-7  cutomer: C2  rating: 1  votes:   2  helpful:   2

"""

LATER_TEXT = """\
Id:   0
ASIN: A1
  title: Renamed
  group: Atlas
  similar: 2  A3  A4
  categories: 1
   |Books[10]|Atlases[15]
  reviews: total: 2
    2003-04-09  cutomer: C1  rating: 2  votes:   0  helpful:   0
    2006-1-1  cutomer: C4  rating: 3  votes:   0  helpful:   0

Id:   1
ASIN: A4
  similar: 1  A2
"""

UNLOADABLE_TEXT = """\
Id:   0
ASIN: A5
  salesrank: 3000000000
  reviews: total: 1
    2006-1-1  cutomer: C5  rating: 0  votes:   0  helpful:   0
"""


def write_dump(dump_dir: Path, *texts: str | bytes, first_id: int = 1) -> str:
    """Write each text to a numbered dump file and return the directory path."""
    dump_dir.mkdir(parents=True, exist_ok=True)
    for file_id, text in enumerate(texts, first_id):
        content = text.encode() if isinstance(text, str) else text
        (dump_dir / f"dump-{file_id}.txt").write_bytes(content)
    return str(dump_dir)
