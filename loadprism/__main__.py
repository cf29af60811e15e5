from loadprism.cli import main

main()
