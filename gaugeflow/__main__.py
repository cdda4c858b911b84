from gaugeflow.cli import main

main()
