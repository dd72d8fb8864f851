from zonescout.cli import main

main()
