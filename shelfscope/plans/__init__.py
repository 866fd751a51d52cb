"""Job entry points: functions of (spark, data_dir) that read input tables and return a result.

Jobs that write also take an `output_dir`, which defaults to a new directory in the scratch area.
They do not modify `data_dir` unless `output_dir` points to the same directory.
"""
