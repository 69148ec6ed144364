"""Entry point for running the corpus steps with `python -m riskloom.llm`."""

from riskloom.llm.cli import main

if __name__ == "__main__":
    main()
