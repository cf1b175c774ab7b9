from varitide.cli import main

main()
