"""End-to-end jobs. Each reads and writes a store, commits once per stage, and returns a `JobResult`."""
