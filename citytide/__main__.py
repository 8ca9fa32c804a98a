from citytide.cli import main

main()
