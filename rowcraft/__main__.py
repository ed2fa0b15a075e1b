"""``python -m rowcraft`` runs the command-line runner (see ``rowcraft.cli``)."""

from rowcraft.cli import main

main()
