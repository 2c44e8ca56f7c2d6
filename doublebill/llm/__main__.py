"""Command-line entry point for the corpus jobs."""

from doublebill import cli
from doublebill.llm import jobs

if __name__ == "__main__":
    cli.main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        program="doublebill.llm",
    )
