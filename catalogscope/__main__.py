from catalogscope.cli import main

main()
