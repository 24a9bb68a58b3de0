"""Run one batch job by name: ``python -m playmaker <job> <data_folder> <output_folder>``.

The job's result is written as Parquet to the output folder.

``python -m playmaker offer-stream <data_folder> <output_folder> [seconds]`` runs the offer job until it is
stopped, and looks for new input after so many seconds (default 5). Started again, it goes on where it was.
"""

from __future__ import annotations

import sys

from playmaker.plans.catalog import JOBS
from playmaker.plans.stream_jobs import run_offer_stream
from playmaker.session import build_session


def main(argv: list[str]) -> int:
    if argv[:1] == ["offer-stream"] and len(argv) in (3, 4):
        run_offer_stream(build_session(), *argv[1:3], every=float(argv[3]) if argv[3:] else 5.0)
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__.strip())
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    name, root, out = argv
    spark = build_session()
    JOBS[name](spark, root).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
