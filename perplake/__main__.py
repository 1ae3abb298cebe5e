from perplake.cli import main

main()
