from chatterscope.cli import main

main()
