"""Run a corpus job: `python -m starweave.llm <job> <data_dir> [--out <folder>]`."""

from starweave.__main__ import main

if __name__ == "__main__":
    main(modules=["starweave.llm.jobs"])
