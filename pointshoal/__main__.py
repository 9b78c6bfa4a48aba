from pointshoal.cli import main

main()
