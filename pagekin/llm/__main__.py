"""``python -m pagekin.llm QUERY --data-dir DIR [--result DIR]`` runs one operator on its table."""

from pagekin.cli import discover_jobs, main
from pagekin.llm import queries

main(offered=discover_jobs([queries]))
