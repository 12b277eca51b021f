from deedmill.cli import main

main()
