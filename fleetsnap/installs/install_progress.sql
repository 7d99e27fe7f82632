SELECT * FROM progress
